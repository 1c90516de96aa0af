SELECT * FROM (
    SELECT product_id, user_id, "timestamp", word_count,
           CASE WHEN coalesce(product_id, '') = '' THEN 'no_product'
                WHEN clean_text IS NULL THEN 'no_text'
                WHEN word_count < 20 THEN 'too_short'
                WHEN copy_no > 1 THEN 'duplicate'
                WHEN product_id NOT IN (SELECT product_id FROM clean_meta) THEN 'no_listing'
                WHEN product_id NOT IN (SELECT product_id FROM product_aggregate) THEN 'few_reviews'
           END AS reason
    FROM ranked_copies
)
WHERE reason IS NOT NULL
