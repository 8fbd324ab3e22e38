-- Requests no job can serve, with the first failing rule.
WITH r AS (SELECT DISTINCT * FROM chat_requests), c AS (
  SELECT request_id, command,
         (win IS NOT NULL)::INT + (draw IS NOT NULL)::INT + (lose IS NOT NULL)::INT
         + (goals_for IS NOT NULL)::INT + (goals_against IS NOT NULL)::INT AS given,
         season, regexp_replace(club_name, '^\s+|\s+$', '', 'g') AS club
  FROM r
), reasons AS (
  SELECT request_id, command,
    CASE WHEN command NOT IN ('analyze', 'predict', 'simulate') THEN 'unknown_command'
         WHEN command = 'analyze' AND season IS NOT NULL AND season NOT BETWEEN 2011 AND 2023 THEN 'season_out_of_range'
         WHEN command = 'predict' AND (club IS NULL OR club = '') THEN 'missing_club'
         WHEN command = 'predict' AND season IS NULL THEN 'missing_season'
         WHEN command = 'predict' AND given BETWEEN 1 AND 4 THEN 'partial_stats' END AS reason
  FROM c
)
SELECT * FROM reasons WHERE reason IS NOT NULL
