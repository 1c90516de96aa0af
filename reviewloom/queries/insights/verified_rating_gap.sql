WITH verified AS (
    SELECT product_id,
           avg(rating) AS verified_rating,
           printf('%.1f', coalesce(nullif(verified_rating, 0), 3))::DOUBLE AS printed
    FROM clean_reviews
    WHERE verified_purchase
    GROUP BY product_id
)
SELECT product_id, review_count, verified_count, avg_rating, verified_rating, answer_class,
       CASE WHEN printed < 3 THEN 'negative'
            WHEN printed < 4 THEN 'mixed'
            WHEN printed >= 4 THEN 'positive' END AS verified_class
FROM product_aggregate
JOIN answer_slots USING (product_id, review_count)
LEFT JOIN verified USING (product_id)
