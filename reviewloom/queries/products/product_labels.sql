WITH ballots AS (
    SELECT * FROM tag_votes
    JOIN (SELECT DISTINCT kind, label, label_rank FROM label_phrases) USING (kind, label)
)
SELECT product_id,
       first(label ORDER BY votes DESC, label_rank) FILTER (kind = 'skin_type') AS skin_type,
       first(label ORDER BY votes DESC, label_rank) FILTER (kind = 'concern') AS concern,
       coalesce(skin_type, 'all') || ' skin' AS skin,
       coalesce(replace(concern, '_', ' '), 'general skincare') AS problem
FROM product_aggregate LEFT JOIN ballots USING (product_id)
GROUP BY product_id
