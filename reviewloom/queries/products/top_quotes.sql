WITH candidates AS (
    SELECT product_id, helpful_vote, clean_text,
           CASE WHEN rating >= 4 THEN 'positive' ELSE 'negative' END AS polarity,
           EXISTS (SELECT 1 FROM complaint_phrases WHERE contains(lowered, phrase)) AS complains
    FROM lowered_reviews SEMI JOIN product_aggregate USING (product_id)
    WHERE rating >= 4 OR rating <= 2
), eligible AS (
    SELECT * FROM candidates
    QUALIFY polarity = 'negative' OR NOT complains
         OR bool_and(complains) OVER (PARTITION BY product_id, polarity)
)
SELECT product_id, polarity,
       row_number() OVER (
           PARTITION BY product_id, polarity ORDER BY helpful_vote DESC, clean_text
       )::INTEGER AS place,
       helpful_vote, clean_text
FROM eligible
QUALIFY place <= 3
