SELECT instruction, input, output, type, skin_type, problem, budget, product_id, text
FROM stored_pairs
WHERE folder = 'train'
ORDER BY file_name, row_no
LIMIT 100
