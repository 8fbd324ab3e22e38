-- Distinct loaded lines whose points differ from 3 * win + draw.
WITH loaded AS (
  SELECT DISTINCT TRY_CAST(trim(season) AS INTEGER) AS season, league_id,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
         rank, points, goals_for, goals_against, win, draw, lose
  FROM standing_history WHERE regexp_full_match(trim(season), '[0-9]+')
)
SELECT league_id, season, name, rank, points, CAST(3 * win + draw AS INTEGER) AS expected_points,
       CAST(3 * win + draw - points AS INTEGER) AS deduction
FROM loaded
WHERE points IS NOT NULL AND win IS NOT NULL AND draw IS NOT NULL AND points <> 3 * win + draw
