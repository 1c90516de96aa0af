SELECT product_id, product_title AS title, price_raw, budget_tier,
       avg(rating) AS avg_rating,
       count(*) AS review_count,
       count(*) FILTER (verified_purchase) AS verified_count,
       count(*) FILTER (rating >= 4) AS pos_count,
       count(*) FILTER (rating <= 2) AS neg_count,
       floor(verified_count / review_count * 100)::INTEGER AS verified_pct,
       floor(pos_count / review_count * 100)::INTEGER AS pos_pct
FROM enrich_reviews
GROUP BY product_id, product_title, price_raw, budget_tier
HAVING count(*) >= 5
