SELECT product_id, phrase,
       count(*) AS mentions,
       count(*) FILTER (rating >= 4) AS positive_mentions,
       count(*) / review_count AS share
FROM lowered_reviews
JOIN product_aggregate USING (product_id)
JOIN complaint_phrases ON contains(lowered, phrase)
GROUP BY product_id, phrase, review_count
