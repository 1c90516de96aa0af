WITH complete AS (
    SELECT * FROM reviews_with_clean_text WHERE product_id <> '' AND clean_text IS NOT NULL
), stages(stage_no, stage, row_count, follows) AS (
    VALUES (1, 'reviews_loaded', (SELECT count(*) FROM reviews), NULL),
           (2, 'after_null_drop', (SELECT count(*) FROM complete), 1),
           (3, 'after_length', (SELECT count(*) FROM complete WHERE word_count >= 20), 2),
           (4, 'after_dedup', (SELECT count(*) FROM clean_reviews), 3),
           (5, 'meta_loaded', (SELECT count(*) FROM product_meta), NULL),
           (6, 'meta_clean', (SELECT count(*) FROM clean_meta), 5),
           (7, 'joined', (SELECT count(*) FROM enrich_reviews), 4),
           (8, 'products', (SELECT count(*) FROM product_aggregate), NULL),
           (9, 'pairs', (SELECT count(*) FROM qa_pairs), NULL)
)
SELECT this.stage_no, this.stage, this.row_count, earlier.row_count - this.row_count AS removed
FROM stages AS this LEFT JOIN stages AS earlier ON this.follows = earlier.stage_no
