SELECT measure, label AS item, pairs AS row_count, share_pct AS amount
FROM label_counts WHERE origin = 'built'
UNION ALL
SELECT measure, bin::TEXT, row_count, lower_edge
FROM histogram_bins WHERE origin = 'built'
UNION ALL
SELECT 'summary', 'mean_rating', count(*), avg(avg_rating)
FROM product_aggregate
UNION ALL
SELECT 'summary', 'median_output_words', count(*), median(words)
FROM profiled_pairs WHERE origin = 'built'
