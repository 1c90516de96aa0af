SELECT parent_asin AS product_id, title, categories, in_domain
FROM assessed_listings
