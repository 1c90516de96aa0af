-- Every bin of every histogram.
WITH measured(origin, measure, bins, amount) AS (
    SELECT origin, 'output_words', 40, least(words, 300)::DOUBLE FROM profiled_pairs WHERE words > 0
    UNION ALL SELECT 'built', 'avg_rating', 40, avg_rating FROM product_aggregate
    UNION ALL SELECT 'built', 'review_count', 40, least(review_count, 100) FROM product_aggregate
    UNION ALL SELECT 'built', 'verified_pct', 30, verified_pct FROM product_aggregate
), ranges AS (
    SELECT origin, measure, bins, if(min(amount) = max(amount), 0.5, 0) AS margin,
           min(amount) - margin AS lo, max(amount) + margin AS hi
    FROM measured
    GROUP BY origin, measure, bins
), edges AS (
    SELECT origin, measure, bin::INTEGER AS bin, bin = bins - 1 AS is_last,
           lo + bin * ((hi - lo) / bins) AS lower_edge,
           if(is_last, hi, lo + (bin + 1) * ((hi - lo) / bins)) AS upper_edge
    FROM (SELECT *, unnest(range(bins)) AS bin FROM ranges)
)
SELECT origin, measure, bin, lower_edge, upper_edge,
       count(*) FILTER (amount >= lower_edge AND (amount < upper_edge OR is_last)) AS row_count
FROM edges JOIN measured USING (origin, measure)
GROUP BY ALL
