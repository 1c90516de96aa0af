SELECT bin, lower_edge, upper_edge, row_count AS pairs,
       (SELECT median(words) FROM profiled_pairs WHERE origin = 'stored') AS median_words
FROM histogram_bins
WHERE origin = 'stored'
