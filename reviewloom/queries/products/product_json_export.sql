WITH placed AS (
    SELECT product_id, polarity, place, struct_pack(helpful_vote, clean_text) AS entry
    FROM top_quotes
)
SELECT product_id, title, avg_rating, review_count,
       coalesce(list(entry ORDER BY place) FILTER (polarity = 'positive'), []) AS pos_quotes,
       coalesce(list(entry ORDER BY place) FILTER (polarity = 'negative'), []) AS neg_quotes
FROM product_aggregate LEFT JOIN placed USING (product_id)
GROUP BY ALL
