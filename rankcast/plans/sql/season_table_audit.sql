-- Per league-season audit of the loaded history against the league's club and game counts.
WITH loaded AS (
  SELECT TRY_CAST(trim(season) AS INTEGER) AS season, league_id,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
         rank, points, goals_for, goals_against, win, draw, lose
  FROM standing_history WHERE regexp_full_match(trim(season), '[0-9]+')
), uniq AS (SELECT DISTINCT * FROM loaded),
sizes AS (SELECT league_id, clubs_per_season AS n, games_per_club AS g FROM leagues),
base AS (
  SELECT league_id, season, count(*) AS lines, count(DISTINCT name) AS clubs
  FROM loaded GROUP BY ALL
), per_row AS (
  SELECT league_id, season,
         count(*) AS distinct_lines,
         count(*) FILTER (WHERE points IS NOT NULL AND win IS NOT NULL AND draw IS NOT NULL
                          AND points <> 3 * win + draw) AS points_mismatch,
         count(*) FILTER (WHERE win IS NOT NULL AND draw IS NOT NULL AND lose IS NOT NULL
                          AND win + draw + lose <> s.g) AS games_mismatch
  FROM uniq LEFT JOIN sizes s USING (league_id) GROUP BY ALL
), ranks AS (
  SELECT league_id, season,
         count(*) FILTER (WHERE holders > 1) AS repeated_ranks,
         count(*) FILTER (WHERE rank BETWEEN 1 AND n) AS present_ranks
  FROM (SELECT league_id, season, rank, count(*) AS holders FROM uniq GROUP BY ALL) r
  LEFT JOIN sizes USING (league_id) GROUP BY ALL
), breaks AS (
  SELECT a.league_id, a.season, count(*) AS order_breaks
  FROM uniq a JOIN uniq b ON a.league_id = b.league_id AND a.season = b.season
   AND a.rank > b.rank AND a.points > b.points
  GROUP BY ALL
)
SELECT b.league_id, b.season, b.lines, b.lines - p.distinct_lines AS repeated_lines, b.clubs,
       CAST(greatest(s.n - b.clubs, 0) AS BIGINT) AS missing_clubs,
       CAST(s.n - r.present_ranks AS BIGINT) AS missing_ranks,
       r.repeated_ranks, p.points_mismatch, p.games_mismatch,
       coalesce(o.order_breaks, 0) AS order_breaks
FROM base b JOIN per_row p USING (league_id, season) JOIN ranks r USING (league_id, season)
LEFT JOIN sizes s USING (league_id) LEFT JOIN breaks o USING (league_id, season)
