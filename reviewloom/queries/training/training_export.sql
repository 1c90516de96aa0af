SELECT text
FROM training_texts
WHERE folder = 'train'
ORDER BY file_name, row_no
LIMIT 10000
