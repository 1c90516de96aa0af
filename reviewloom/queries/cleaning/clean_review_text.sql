SELECT product_id, user_id, "timestamp", clean_text, word_count
FROM reviews_with_clean_text
