-- Every raw review, numbered among its copies from the best down.
SELECT *, row_number() OVER (
           PARTITION BY product_id, clean_text
           ORDER BY helpful_vote DESC NULLS LAST, "timestamp" DESC NULLS LAST,
                    user_id DESC NULLS LAST, rating DESC NULLS LAST,
                    verified_purchase DESC NULLS LAST) AS copy_no
FROM reviews_with_clean_text
