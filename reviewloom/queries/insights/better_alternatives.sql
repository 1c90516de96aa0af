WITH priced AS (
    SELECT product_id, skin, problem, answer_class, review_count, price_num::DOUBLE AS amount
    FROM answer_slots JOIN clean_meta USING (product_id)
    WHERE isfinite(price_num)
)
SELECT poor.product_id,
       row_number() OVER (
           PARTITION BY poor.product_id
           ORDER BY abs(poor.amount - good.amount), good.review_count DESC, good.product_id
       )::INTEGER AS place,
       good.product_id AS alternative_id,
       abs(poor.amount - good.amount) AS price_gap
FROM priced AS poor JOIN priced AS good USING (skin, problem)
WHERE poor.answer_class = 'negative' AND good.answer_class = 'positive'
QUALIFY place <= 3
