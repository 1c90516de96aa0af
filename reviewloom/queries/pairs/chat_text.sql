SELECT folder, file_name, row_no,
       (SELECT system_turn || to_user FROM chat_frame) || instruction
           || (SELECT to_assistant FROM chat_frame) || output || '<|eot_id|>' AS text
FROM stored_pairs
