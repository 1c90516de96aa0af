-- The fine-tuning text of every pair that passes the gate.
SELECT folder, file_name, row_no,
       (SELECT tuning_turn || to_user FROM chat_frame) || question
           || (SELECT to_assistant FROM chat_frame) || ascii_output || '<|eot_id|>' AS text
FROM gated_pairs
WHERE verdict = 'kept'
