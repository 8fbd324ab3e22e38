-- Each raw spelling mapped to the one club of its league whose name or short name matches.
WITH raw AS (
  SELECT DISTINCT league_id, name AS raw_name FROM standing_history WHERE name IS NOT NULL
  UNION
  SELECT DISTINCT coalesce(league_id, 135), club_name FROM chat_requests WHERE club_name IS NOT NULL
), keys AS (
  SELECT DISTINCT league_id, club_id, lower(regexp_replace(club_name, '^\s+|\s+$', '', 'g')) AS k FROM clubs
  UNION
  SELECT DISTINCT league_id, club_id, lower(regexp_replace(short_name, '^\s+|\s+$', '', 'g')) FROM clubs
), m AS (
  SELECT r.league_id, r.raw_name, count(DISTINCT k.club_id) AS matches, min(k.club_id) AS club_id
  FROM raw r LEFT JOIN keys k
    ON k.league_id = r.league_id AND k.k = lower(regexp_replace(r.raw_name, '^\s+|\s+$', '', 'g'))
  GROUP BY ALL
)
SELECT league_id, raw_name, CASE WHEN matches = 1 THEN club_id END AS club_id,
       CASE WHEN matches = 1 THEN 'matched' WHEN matches > 1 THEN 'ambiguous' ELSE 'unmatched' END AS status
FROM m
