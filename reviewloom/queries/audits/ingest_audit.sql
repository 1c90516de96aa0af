WITH lines AS (
    SELECT *,
           if(json_valid(raw_line) AND ltrim(raw_line, E' \t') LIKE '{%', raw_line, NULL) AS object
    FROM (SELECT 'reviews' AS source, * FROM review_lines
          UNION ALL SELECT 'meta', * FROM meta_lines)
), typed(source, member, kind) AS (
    VALUES ('reviews', 'rating', 'float'), ('reviews', 'timestamp', 'long'),
           ('reviews', 'helpful_vote', 'int'), ('reviews', 'verified_purchase', 'boolean'),
           ('meta', 'average_rating', 'float'), ('meta', 'rating_number', 'int')
), members AS (
    SELECT *, json_extract(object, member)::TEXT AS written,
           regexp_full_match(written, '-?[0-9]+') AS is_whole,
           CASE WHEN written IS NULL OR written = 'null' THEN true
                WHEN kind = 'float' THEN regexp_matches(written, '^-?[0-9]')
                WHEN kind = 'long' THEN is_whole AND try_cast(written AS BIGINT) IS NOT NULL
                WHEN kind = 'int' THEN is_whole AND try_cast(written AS INTEGER) IS NOT NULL
                ELSE written IN ('true', 'false') END AS fits
    FROM lines JOIN typed USING (source)
), verdicts AS (
    SELECT source, file_name,
           CASE WHEN trim(raw_line, E' \t') = '' THEN 'blank'
                WHEN object IS NULL THEN 'broken'
                WHEN bool_and(fits) THEN 'good'
                ELSE 'mistyped' END AS verdict
    FROM members
    GROUP BY source, file_name, line_no, raw_line, object
)
SELECT source, file_name, file_name GLOB 'part_*.jsonl' AS is_read,
       count(*) AS total_lines,
       count(*) FILTER (verdict = 'blank') AS blank_lines,
       count(*) FILTER (verdict = 'broken') AS broken_lines,
       count(*) FILTER (verdict = 'mistyped') AS mistyped_lines,
       count(*) FILTER (verdict = 'good') AS good_lines
FROM verdicts
GROUP BY ALL
