SELECT instruction, input, output, type, skin_type, problem, budget, product_id, text,
       CASE ('0x' || md5('42:' || product_id)[:8])::BIGINT * 10 // 4294967296
           WHEN 9 THEN 'test' WHEN 8 THEN 'val' ELSE 'train' END AS split
FROM stored_pairs
WHERE product_id IS NOT NULL
