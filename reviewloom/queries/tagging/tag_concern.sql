SELECT product_id, clean_text, arg_min(label, label_rank) FILTER (kind = 'concern') AS concern
FROM clean_reviews LEFT JOIN mentioned_labels USING (product_id, clean_text)
GROUP BY product_id, clean_text
