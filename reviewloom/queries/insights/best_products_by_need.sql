SELECT skin, problem, budget_tier,
       row_number() OVER (
           PARTITION BY skin, problem, budget_tier
           ORDER BY avg_rating DESC, review_count DESC, product_id)::INTEGER AS place,
       product_id, avg_rating, review_count
FROM product_aggregate JOIN product_labels USING (product_id)
QUALIFY place <= 5
