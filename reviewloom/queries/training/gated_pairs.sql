-- Every stored pair with its trimmed question, ASCII answer and verdict.
SELECT folder, file_name, row_no,
       coalesce(instruction, '')
           .regexp_replace('^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')
           AS question,
       list_transform(
           regexp_extract_all(coalesce(output, '') || ' ', '[[:ascii:]]+|[[:^ascii:]]'),
           lambda run: CASE WHEN unicode(run) < 128 THEN run
                            WHEN regexp_matches(run, '[\p{Zs}\p{Po}\p{Pd}]') THEN ' '
                            ELSE '' END
       ).list_aggregate('string_agg', '').regexp_replace('[\t-\r\x1c-\x20]+', ' ', 'g').trim(' ')
           AS ascii_output,
       length(question)::INTEGER AS instruction_chars,
       length(ascii_output)::INTEGER AS output_chars,
       CASE WHEN least(instruction_chars, output_chars) = 0 THEN 'empty'
            WHEN instruction_chars < 10 THEN 'short_instruction'
            WHEN output_chars < 30 THEN 'short_output'
            WHEN regexp_matches(ascii_output, 'None ?skin') THEN 'none_skin'
            ELSE 'kept' END AS verdict
FROM stored_pairs
