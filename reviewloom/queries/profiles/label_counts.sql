-- Pairs per label, with only the six commonest skin types.
WITH counts AS (
    SELECT origin, 'type' AS measure, coalesce(type, '(none)') AS label, count(*) AS pairs
    FROM profiled_pairs GROUP BY ALL
    UNION ALL
    SELECT origin, 'budget', coalesce(budget, '(none)'), count(*) FROM profiled_pairs GROUP BY ALL
    UNION ALL
    SELECT origin, 'skin_type', skin_type, count(*) FROM profiled_pairs GROUP BY ALL
), shares AS (
    SELECT *, 100 * pairs / sum(pairs) OVER (PARTITION BY origin, measure) AS share_pct FROM counts
)
SELECT * FROM shares
WHERE label IS NOT NULL
QUALIFY measure <> 'skin_type'
     OR row_number() OVER (PARTITION BY origin, measure ORDER BY pairs DESC, label) <= 6
