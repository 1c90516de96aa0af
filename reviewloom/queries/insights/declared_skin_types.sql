WITH members AS (
    SELECT parent_asin AS product_id,
           json_extract(if(json_valid(details), details, NULL), '$."Skin Type"') AS member
    FROM product_meta
), types AS (
    SELECT DISTINCT product_id, lower(trim(unnest(string_split(member ->> '$', ',')), ' ')) AS type
    FROM members
    WHERE json_type(member) = 'VARCHAR'
)
SELECT product_id,
       string_agg(type, ',' ORDER BY type) AS declared,
       skin_type AS voted,
       CASE WHEN skin_type IS NOT NULL THEN bool_or(type IN (skin_type, 'all')) END AS agrees
FROM product_labels JOIN types USING (product_id)
WHERE type <> ''
GROUP BY product_id, skin_type
