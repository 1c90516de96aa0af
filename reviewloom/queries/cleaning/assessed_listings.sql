-- Every raw listing with its searched text, domain mark, price and tier.
SELECT *,
       lower(replace(coalesce(title, '') || ' ' || coalesce(categories, ''), 'İ', 'i' || chr(775)))
           AS search_text,
       len(list_filter(keywords, lambda keyword: contains(search_text, keyword))) > 0 AS in_domain,
       nullif(try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS FLOAT), 0) AS price_num,
       CASE WHEN price_num > 30 THEN 'high'
            WHEN price_num >= 15 THEN 'mid'
            WHEN price_num > 0 THEN 'low'
            ELSE 'unknown' END AS budget_tier
FROM (SELECT *, (SELECT list(keyword) FROM domain_keywords) AS keywords FROM product_meta)
