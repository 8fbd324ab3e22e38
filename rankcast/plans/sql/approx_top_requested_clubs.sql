-- Predict-request clubs asked about in at least 2% of such requests, with exact counts.
WITH p AS (
  SELECT DISTINCT request_id, coalesce(league_id, 135) AS league_id,
         regexp_replace(club_name, '^\s+|\s+$', '', 'g') AS name
  FROM chat_requests WHERE command = 'predict' AND club_name IS NOT NULL
), c AS (SELECT league_id, name, count(*) AS approx_requests FROM p GROUP BY ALL)
SELECT * FROM c WHERE approx_requests >= 0.02 * (SELECT count(*) FROM p)
