SELECT clean_text,
       count(DISTINCT product_id) AS products,
       count(DISTINCT user_id) AS reviewers,
       avg(rating) AS avg_rating
FROM clean_reviews
GROUP BY clean_text
HAVING products >= 2
