SELECT parent_asin AS product_id, price AS price_raw, price_num, budget_tier
FROM assessed_listings
