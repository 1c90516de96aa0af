SELECT product_id, clean_text, word_count,
       coalesce(rating, 3)::FLOAT AS rating,
       coalesce(helpful_vote, 0) AS helpful_vote,
       coalesce(verified_purchase, false) AS verified_purchase,
       user_id, "timestamp"
FROM ranked_copies
WHERE product_id <> '' AND word_count >= 20 AND copy_no = 1
