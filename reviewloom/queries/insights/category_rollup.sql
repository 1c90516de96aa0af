WITH decoded AS (
    SELECT product_id,
           if(json_valid(categories_raw), categories_raw, NULL) AS document,
           CASE WHEN json_structure(document) = '["VARCHAR"]'
                THEN list_filter(from_json(document, '["VARCHAR"]'), lambda name: name <> '')
           END AS given,
           if(len(given) > 0, given, ['(none)']) AS names
    FROM clean_meta
), nodes AS (
    SELECT product_id, depth::INTEGER AS depth, array_to_string(names[:depth], ' > ') AS path
    FROM (SELECT *, generate_subscripts(names, 1) AS depth FROM decoded)
)
SELECT depth, path,
       count(DISTINCT product_id) AS products,
       count(clean_text) AS review_count,
       avg(rating) AS avg_rating
FROM nodes LEFT JOIN clean_reviews USING (product_id)
GROUP BY ALL
