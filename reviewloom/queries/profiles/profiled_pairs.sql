-- The two sets of pairs that get profiled: the stored ones and the freshly built ones.
SELECT 'stored' AS origin, type, skin_type, budget, len(string_split(output, ' ')) AS words
FROM stored_pairs
UNION ALL
SELECT 'built', type, skin_type, budget, len(string_split(output, ' '))
FROM qa_pairs
