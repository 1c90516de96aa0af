SELECT *
FROM clean_reviews JOIN clean_meta USING (product_id)
