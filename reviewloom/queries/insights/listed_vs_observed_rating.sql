WITH listed AS (
    SELECT parent_asin AS product_id, average_rating AS listed_rating, rating_number AS listed_count
    FROM product_meta
    WHERE average_rating IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY parent_asin ORDER BY rating_number DESC NULLS LAST, average_rating DESC) = 1
)
SELECT product_id, avg_rating, review_count, listed_rating, listed_count,
       abs(avg_rating - listed_rating::DOUBLE) > 0.5 AS differs
FROM product_aggregate LEFT JOIN listed USING (product_id)
