WITH best AS (
    SELECT product_id,
           min(clean_text) FILTER (polarity = 'positive') AS pos_quote,
           min(clean_text) FILTER (polarity = 'negative') AS neg_quote
    FROM top_quotes
    WHERE place = 1
    GROUP BY product_id
), padded AS (
    SELECT *, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$' AS padding
    FROM product_aggregate
)
SELECT product_id,
       left(regexp_replace(title, padding, '', 'g'), 60) AS title,
       skin_type, skin, problem,
       budget_tier AS budget,
       CASE WHEN regexp_replace(price_raw, padding, '', 'g') NOT IN ('', 'None', 'nan')
            THEN price_raw END AS price,
       printf('%.1f', coalesce(nullif(avg_rating, 0), 3)) AS rating,
       CASE WHEN rating::DOUBLE < 3 THEN 'negative'
            WHEN rating::DOUBLE < 4 THEN 'mixed'
            ELSE 'positive' END AS answer_class,
       review_count, verified_pct,
       round_even(pos_count / review_count * 100, 0)::INTEGER AS liked_pct,
       pos_quote, neg_quote
FROM padded JOIN product_labels USING (product_id) LEFT JOIN best USING (product_id)
