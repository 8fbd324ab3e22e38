-- Counts, nulls, range, mean and sample spread of rank and the six features.
WITH v AS (
  SELECT 'rank' AS col, rank AS v FROM standing_history
  UNION ALL SELECT 'points', points FROM standing_history
  UNION ALL SELECT 'goals_for', goals_for FROM standing_history
  UNION ALL SELECT 'goals_against', goals_against FROM standing_history
  UNION ALL SELECT 'win', win FROM standing_history
  UNION ALL SELECT 'draw', draw FROM standing_history
  UNION ALL SELECT 'lose', lose FROM standing_history
)
SELECT col AS "column", count(v) AS non_null, count(*) - count(v) AS nulls,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean,
       CASE WHEN count(v) > 1 THEN stddev_samp(v) END AS stddev
FROM v GROUP BY col
