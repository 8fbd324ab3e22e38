-- Sessions of each chat separated by 30 minutes or more of silence.
WITH r AS (SELECT DISTINCT * FROM chat_requests), g AS (
  SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                   OR received_at - lag(received_at) OVER w >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS starts
  FROM r WINDOW w AS (PARTITION BY chat_id ORDER BY received_at, request_id)
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY chat_id ORDER BY received_at, request_id
                              ROWS UNBOUNDED PRECEDING) AS session_no
  FROM g
)
SELECT chat_id, min(received_at) AS session_start, max(received_at) AS session_end,
       count(DISTINCT request_id) AS requests, list_sort(list(DISTINCT command)) AS commands
FROM s GROUP BY chat_id, session_no
