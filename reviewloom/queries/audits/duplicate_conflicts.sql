SELECT product_id, clean_text,
       count(*) AS copies,
       count(DISTINCT user_id) AS reviewers,
       min(stars) AS min_rating,
       max(stars) AS max_rating,
       arg_min(stars, copy_no) AS kept_rating
FROM (SELECT *, coalesce(rating, 3)::FLOAT AS stars FROM ranked_copies)
WHERE product_id <> '' AND word_count >= 20
GROUP BY product_id, clean_text
HAVING count(DISTINCT stars) > 1 OR reviewers > 1
