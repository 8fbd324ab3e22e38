-- Standings-service address of every league-season that analyze requests need.
WITH a AS (SELECT DISTINCT * FROM chat_requests WHERE command = 'analyze'),
s AS (
  SELECT request_id, coalesce(league_id, 135) AS league_id,
         unnest(CASE WHEN season IS NULL THEN range(2011, 2024)
                     WHEN season BETWEEN 2011 AND 2023 THEN [season] ELSE [] END) AS season
  FROM a
)
SELECT request_id, league_id, CAST(season AS INTEGER) AS season,
       'https://feed.example.test/v3/standings?league=' || league_id || '&season=' || season AS url
FROM s
