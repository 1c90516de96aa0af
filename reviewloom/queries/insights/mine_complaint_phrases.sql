WITH sided AS (
    SELECT product_id, clean_text, rating <= 2 AS is_negative
    FROM clean_reviews
    WHERE rating <= 2 OR rating >= 4
),
stretches AS (
    SELECT *,
           string_split(unnest(regexp_extract_all(
               lower(replace(clean_text, 'İ', 'i' || chr(775))),
               '[\pL\pM\pN''’]+(?: [\pL\pM\pN''’]+)*')), ' ') AS words
    FROM sided
),
held AS (
    SELECT DISTINCT product_id, clean_text, is_negative,
           unnest(flatten([[array_to_string(words[i:i + n], ' ')
                            FOR i IN generate_series(1, len(words) - n)]
                           FOR n IN [0, 1, 2]])) AS phrase
    FROM stretches
),
counted AS (
    SELECT phrase,
           count(*) FILTER (is_negative) AS neg_reviews,
           count(*) FILTER (NOT is_negative) AS pos_reviews,
           count(DISTINCT product_id) FILTER (is_negative) AS products
    FROM held
    GROUP BY phrase
),
totals AS (
    SELECT count(*) FILTER (is_negative) AS negatives,
           count(*) FILTER (NOT is_negative) AS positives
    FROM sided
)
SELECT counted.*,
       neg_reviews * (positives + 1) / (negatives * (pos_reviews + 1)) AS lift,
       EXISTS (SELECT 1 FROM complaint_phrases c WHERE contains(counted.phrase, c.phrase)) AS known
FROM counted, totals
WHERE products >= 5 AND lift >= 2
