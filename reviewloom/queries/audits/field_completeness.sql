WITH cells AS (
    SELECT 'reviews' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM reviews)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'product_meta', *
    FROM (SELECT COLUMNS(*)::TEXT FROM product_meta)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name,
       count(*) AS total_rows,
       count(*) FILTER (cell IS NULL) AS null_rows,
       count(*) FILTER (cell = '') AS empty_rows,
       count(DISTINCT cell) AS distinct_values
FROM cells
GROUP BY ALL
