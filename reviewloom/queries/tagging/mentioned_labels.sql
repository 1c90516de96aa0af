-- Each label of the built-in lexicons that a clean review mentions.
SELECT DISTINCT product_id, clean_text, kind, label, label_rank
FROM lowered_reviews JOIN label_phrases ON contains(lowered, phrase)
