SELECT coalesce(nullif(parent_asin, ''), asin) AS product_id,
       count(*) AS review_count,
       avg(coalesce(rating, 3)) AS avg_rating,
       count(*) FILTER (verified_purchase) AS verified_count,
       count(*) FILTER (rating >= 4) AS pos_count,
       count(*) FILTER (rating <= 2) AS neg_count,
       coalesce(sum(helpful_vote), 0)::BIGINT AS helpful_votes
FROM reviews
WHERE product_id <> ''
GROUP BY product_id
HAVING count(*) >= 5
