WITH hits AS (
    SELECT keyword,
           regexp_matches(search_text, '(^|[^a-z0-9])' || keyword || '([^a-z0-9]|$)') AS is_word,
           count(*) OVER (PARTITION BY listing_no) AS keywords_found,
           bool_or(is_word) OVER (PARTITION BY listing_no) AS any_word
    FROM (SELECT search_text, row_number() OVER () AS listing_no FROM assessed_listings)
    JOIN domain_keywords ON contains(search_text, keyword)
)
SELECT keyword,
       count(is_word) AS substring_hits,
       count(*) FILTER (is_word) AS word_hits,
       count(*) FILTER (keywords_found = 1) AS sole_hits,
       count(*) FILTER (NOT any_word) AS doubtful_hits
FROM domain_keywords LEFT JOIN hits USING (keyword)
GROUP BY keyword
