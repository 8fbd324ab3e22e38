-- Per league-season totals and spread of points and goals over distinct loaded lines.
WITH uniq AS (
  SELECT DISTINCT TRY_CAST(trim(season) AS INTEGER) AS season, league_id,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
         rank, points, goals_for, goals_against, win, draw, lose
  FROM standing_history WHERE regexp_full_match(trim(season), '[0-9]+')
)
SELECT league_id, season, count(*) AS lines, avg(points) AS avg_points,
       stddev_samp(points) AS stddev_points, max(points) AS max_points,
       CAST(sum(goals_for) AS BIGINT) AS goals_for, CAST(sum(goals_against) AS BIGINT) AS goals_against
FROM uniq GROUP BY ALL
