SELECT measure, bin, lower_edge, upper_edge, row_count AS products
FROM histogram_bins
WHERE measure <> 'output_words'
