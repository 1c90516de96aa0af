SELECT product_id,
       count(*) FILTER (folder = 'train') AS train_pairs,
       count(*) FILTER (folder = 'val') AS val_pairs,
       count(*) FILTER (folder = 'test') AS test_pairs
FROM stored_pairs
WHERE product_id IS NOT NULL AND folder IN ('train', 'val', 'test')
GROUP BY product_id
HAVING count(DISTINCT folder) > 1
