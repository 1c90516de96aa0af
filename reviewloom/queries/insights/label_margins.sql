WITH standings AS (
    SELECT product_id, kind,
           first(label ORDER BY votes DESC, label_rank) AS label,
           list(votes ORDER BY votes DESC) AS counts
    FROM tag_votes
    JOIN (SELECT DISTINCT kind, label, label_rank FROM label_phrases) USING (kind, label)
    GROUP BY product_id, kind
)
SELECT product_id, kind, label,
       counts[1] AS votes,
       coalesce(counts[2], 0) AS runner_up_votes,
       votes > greatest(runner_up_votes, 1) AS is_trusted
FROM standings
