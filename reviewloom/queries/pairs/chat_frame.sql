-- The fixed parts of the chat format, as one row.
SELECT E'<|begin_of_text|><|start_header_id|>system<|end_header_id|>\n'
           || 'You are a knowledgeable beauty and personal care product assistant. You provide '
           || 'accurate, personalized product recommendations based on skin type, concerns, and '
           || 'verified customer reviews.' AS system_turn,
       system_turn || ' Always give specific, complete responses based on the product asked about.'
           AS tuning_turn,
       E'<|eot_id|>\n<|start_header_id|>user<|end_header_id|>\n' AS to_user,
       E'<|eot_id|>\n<|start_header_id|>assistant<|end_header_id|>\n' AS to_assistant
