SELECT product_id,
       CASE ('0x' || md5('42:' || product_id)[:8])::BIGINT * 10 // 4294967296
           WHEN 9 THEN 'test' WHEN 8 THEN 'val' ELSE 'train' END AS split
FROM (SELECT DISTINCT coalesce(nullif(parent_asin, ''), asin) AS product_id FROM reviews)
WHERE product_id <> ''
