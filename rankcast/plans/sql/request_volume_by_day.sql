-- Distinct requests and chats per UTC day and command.
SELECT CAST(timezone('UTC', received_at) AS DATE) AS day, command,
       count(DISTINCT request_id) AS requests, count(DISTINCT chat_id) AS chats
FROM (SELECT DISTINCT * FROM chat_requests) GROUP BY ALL
