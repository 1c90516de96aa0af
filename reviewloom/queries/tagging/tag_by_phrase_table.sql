WITH matches AS (
    SELECT product_id, clean_text, lexicon, tag_label,
           row_number() OVER (
               PARTITION BY product_id, clean_text, lexicon ORDER BY priority, tag_label
           ) AS match_no
    FROM lowered_reviews
    JOIN tag_phrases ON contains(lowered, lower(replace(phrase, 'İ', 'i' || chr(775))))
)
SELECT product_id, lexicon, tag_label,
       count(DISTINCT clean_text) AS any_votes,
       count(*) FILTER (match_no = 1) AS first_votes
FROM matches
GROUP BY ALL
