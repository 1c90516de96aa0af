WITH dated AS (
    SELECT product_id, rating, date_trunc('month', try(epoch_ms("timestamp")))::DATE AS month_start
    FROM clean_reviews
    WHERE year(month_start) BETWEEN 2000 AND 2099
)
SELECT DISTINCT product_id, month_start,
       count(*) OVER in_month AS review_count,
       avg(rating) OVER in_month AS avg_rating,
       count(*) OVER to_date AS running_count,
       avg(rating) OVER to_date AS running_rating,
       running_count >= 5 AS qualifies
FROM dated
WINDOW in_month AS (PARTITION BY product_id, month_start),
       to_date AS (PARTITION BY product_id ORDER BY month_start)
