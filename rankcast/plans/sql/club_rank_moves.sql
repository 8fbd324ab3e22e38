-- Each club-season with the rank of the club's previous recorded season and the change.
WITH uniq AS (
  SELECT DISTINCT TRY_CAST(trim(season) AS INTEGER) AS season, league_id,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
         rank, points, goals_for, goals_against, win, draw, lose
  FROM standing_history WHERE regexp_full_match(trim(season), '[0-9]+')
), best AS (SELECT league_id, name, season, min(rank) AS rank FROM uniq GROUP BY ALL)
SELECT league_id, name, season, rank,
       lag(season) OVER w AS prev_season, lag(rank) OVER w AS prev_rank,
       CAST(lag(rank) OVER w - rank AS INTEGER) AS move
FROM best WINDOW w AS (PARTITION BY league_id, name ORDER BY season)
