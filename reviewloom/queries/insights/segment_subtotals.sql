WITH attributed AS (
    SELECT product_id, rating, budget_tier AS tier,
           coalesce(concern, '(none)') AS topic,
           if(verified_purchase, 'yes', 'no') AS bought
    FROM enrich_reviews JOIN tag_concern USING (product_id, clean_text)
)
SELECT coalesce(tier, '(all)') AS budget_tier,
       coalesce(topic, '(all)') AS concern,
       coalesce(bought, '(all)') AS verified,
       count(*) AS review_count,
       count(DISTINCT product_id) AS products,
       avg(rating) AS avg_rating,
       count(*) FILTER (rating >= 4) AS pos_count
FROM attributed
GROUP BY CUBE (tier, topic, bought)
HAVING count(*) > 0
