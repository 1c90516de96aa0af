-- Clean reviews in Unicode lower case. DuckDB alone would drop the dot of a capital İ.
SELECT *, lower(replace(clean_text, 'İ', 'i' || chr(775))) AS lowered
FROM clean_reviews
