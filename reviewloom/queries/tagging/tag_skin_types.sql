SELECT product_id, clean_text,
       string_agg(label, ',' ORDER BY label_rank) FILTER (kind = 'skin_type') AS skin_types
FROM clean_reviews LEFT JOIN mentioned_labels USING (product_id, clean_text)
GROUP BY product_id, clean_text
