-- Per league and club name: seasons, first and last, best, worst and mean rank, titles.
WITH uniq AS (
  SELECT DISTINCT TRY_CAST(trim(season) AS INTEGER) AS season, league_id,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
         rank, points, goals_for, goals_against, win, draw, lose
  FROM standing_history WHERE regexp_full_match(trim(season), '[0-9]+')
)
SELECT league_id, name, count(DISTINCT season) AS seasons, min(season) AS first_season,
       max(season) AS last_season, min(rank) AS best_rank, max(rank) AS worst_rank,
       avg(rank) AS mean_rank, count(*) FILTER (WHERE rank = 1) AS titles
FROM uniq GROUP BY ALL
