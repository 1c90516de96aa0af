SELECT product_id,
       upper(skin[1]) || lower(skin[2:]) || ' and ' || title || ': rated ' || rating || '/5. '
       || upper(problem[1]) || lower(problem[2:])
       || ' is the main topic, so judge it on ' || problem || '.' AS sentence
FROM answer_slots
