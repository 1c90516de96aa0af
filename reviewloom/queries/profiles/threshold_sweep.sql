WITH thresholds AS (
    SELECT min_words, unnest([1, 3, 5, 10, 20]) AS min_reviews
    FROM (SELECT unnest([5, 10, 20, 30, 50]) AS min_words)
), qualifying AS (
    SELECT min_words, min_reviews, product_id, count(DISTINCT clean_text) AS texts
    FROM reviews_with_clean_text
    SEMI JOIN clean_meta USING (product_id)
    JOIN thresholds ON word_count >= min_words
    WHERE product_id <> ''
    GROUP BY min_words, min_reviews, product_id
    HAVING texts >= min_reviews
)
SELECT min_words, min_reviews,
       count(product_id) AS products, coalesce(sum(texts), 0)::BIGINT AS review_count
FROM thresholds LEFT JOIN qualifying USING (min_words, min_reviews)
GROUP BY ALL
