SELECT coalesce(nullif(listing.store, ''), '(none)') AS store,
       count(*) AS products,
       sum(product.review_count)::BIGINT AS review_count,
       sum(product.avg_rating * product.review_count) / sum(product.review_count) AS avg_rating,
       sum(verified_count) / sum(product.review_count) AS verified_share,
       median(price_num::DOUBLE) AS median_price,
       first(product_id ORDER BY product.review_count DESC, product_id) AS top_product_id
FROM product_aggregate AS product JOIN clean_meta AS listing USING (product_id)
GROUP BY 1
