SELECT product_id, kind, label, count(*) AS votes
FROM (
    SELECT product_id, kind, label FROM mentioned_labels WHERE kind = 'skin_type'
    UNION ALL
    SELECT product_id, 'concern', concern FROM tag_concern WHERE concern IS NOT NULL
)
GROUP BY ALL
