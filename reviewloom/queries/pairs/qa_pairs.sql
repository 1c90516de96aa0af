WITH tokens AS (
    SELECT *, unnest(parts) AS token, generate_subscripts(parts, 1) AS token_no
    FROM (SELECT *, [''] || regexp_extract_all(wording, '\{[^{}]*\}|[^{]+|\{') AS parts
          FROM qa_templates)
), filled AS (
    SELECT product_id, qa_type, pair_field, seq, template_id, token_no,
           try_cast(regexp_extract(token, '^\{(?:pos|neg):([0-9]+)\}$', 1) AS BIGINT)
               AS word_budget,
           string_split(if(token LIKE '{pos%', pos_quote, neg_quote), ' ') AS words,
           MAP {'{product_id}': product_id, '{title}': title, '{skin_type}': skin_type,
                '{skin}': skin, '{problem}': problem, '{budget}': budget, '{price}': price,
                '{rating}': rating, '{answer_class}': slots.answer_class,
                '{review_count}': review_count::TEXT, '{verified_pct}': verified_pct::TEXT,
                '{liked_pct}': liked_pct::TEXT, '{pos_quote}': pos_quote,
                '{neg_quote}': neg_quote} AS named,
           CASE WHEN word_budget IS NOT NULL
                THEN coalesce(array_to_string(words[:word_budget], ' '), '')
                     || CASE len(words) > word_budget WHEN true THEN '...' WHEN false THEN '' END
                WHEN map_contains(named, token) THEN named[token]
                ELSE token END AS printed
    FROM answer_slots AS slots JOIN tokens ON tokens.answer_class IN (slots.answer_class, 'any')
), wordings AS (
    SELECT product_id, qa_type, pair_field, seq, template_id,
           if(count(printed) = count(*), string_agg(printed, '' ORDER BY token_no), '') AS wording
    FROM filled
    GROUP BY ALL
), drafts AS (
    SELECT product_id, qa_type AS type,
           list(wording ORDER BY seq, template_id) FILTER (pair_field = 'instruction') AS questions,
           string_agg(wording, '' ORDER BY seq, template_id) FILTER (pair_field = 'output')
               AS answer,
           md5(product_id || CASE qa_type WHEN 'user_aware_recommendation' THEN 'rec'
                                          WHEN 'reasoned_sentiment_summary' THEN 'sum'
                                          WHEN 'specific_reasoned_qa' THEN 'spec' END) AS digest,
           (('0x' || digest[:16])::UBIGINT::UHUGEINT << 64) + ('0x' || digest[17:])::UBIGINT AS draw
    FROM wordings
    GROUP BY product_id, qa_type
)
SELECT product_id, type,
       questions[(draw % len(questions)::UHUGEINT)::INTEGER + 1] AS instruction,
       '' AS input,
       regexp_replace(answer, '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
           AS output,
       skin_type, problem, budget
FROM drafts JOIN answer_slots USING (product_id)
WHERE instruction <> '' AND output <> ''
  AND (type <> 'reasoned_sentiment_summary' OR coalesce(pos_quote, neg_quote) IS NOT NULL)
