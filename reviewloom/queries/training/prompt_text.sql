SELECT conv_id, turn,
       (SELECT tuning_turn || to_user FROM chat_frame) || text
           || (SELECT to_assistant FROM chat_frame) AS prompt
FROM conversations
WHERE role = 'user' AND text IS NOT NULL
