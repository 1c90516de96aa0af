WITH marked AS (
    SELECT product_id, label AS skin_type, rating,
           coalesce(list_contains(string_split(skin_types, ','), label), false) AS is_mention
    FROM clean_reviews
    SEMI JOIN product_aggregate USING (product_id)
    JOIN tag_skin_types USING (product_id, clean_text)
    JOIN tag_votes USING (product_id)
    WHERE kind = 'skin_type'
)
SELECT product_id, skin_type,
       count(*) FILTER (is_mention) AS mentions,
       avg(rating) FILTER (is_mention) AS avg_rating,
       count(*) FILTER (is_mention AND rating <= 2) AS neg_count,
       avg(rating) FILTER (NOT is_mention) AS others_rating
FROM marked
GROUP BY ALL
