-- Every raw review with its product id, clean text and word count.
SELECT CASE WHEN parent_asin <> '' THEN parent_asin ELSE asin END AS product_id,
       user_id, "timestamp", rating, helpful_vote, verified_purchase,
       nullif(trim(
           coalesce(decoded, text)
               .regexp_replace('<[^>]+>', ' ', 'g')
               .regexp_replace('\[\[[A-Z]+:[^\]]*\]\]', ' ', 'g')
               .regexp_replace('\[[A-Z]+:[^\]]*\]', ' ', 'g')
               .regexp_replace('[\pZ\t-\r\x1c-\x1f\x85]+', ' ', 'g'),
           ' '), '') AS clean_text,
       coalesce(len(string_split(clean_text, ' ')), 0)::INTEGER AS word_count
FROM reviews LEFT JOIN decoded_texts USING (text)
