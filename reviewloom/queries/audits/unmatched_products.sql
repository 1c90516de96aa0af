WITH lost AS (
    SELECT product_id, count(*) AS lost_reviews
    FROM clean_reviews ANTI JOIN clean_meta USING (product_id)
    GROUP BY product_id
)
SELECT product_id,
       CASE WHEN count(parent_asin) = 0 THEN 'no_listing'
            WHEN count(nullif(title, '')) = 0 THEN 'no_title'
            ELSE 'off_domain' END AS reason,
       lost_reviews
FROM lost LEFT JOIN product_meta ON parent_asin = product_id
GROUP BY product_id, lost_reviews
UNION ALL
SELECT product_id, 'no_reviews', 0
FROM clean_meta ANTI JOIN clean_reviews USING (product_id)
