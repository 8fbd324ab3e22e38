-- Names that joined or left a league between consecutive seasons that both have lines.
WITH present AS (
  SELECT DISTINCT league_id, TRY_CAST(trim(season) AS INTEGER) AS season,
         regexp_replace(name, '^\s+|\s+$', '', 'g') AS name
  FROM standing_history WHERE regexp_full_match(trim(season), '[0-9]+')
), seasons AS (SELECT DISTINCT league_id, season FROM present)
SELECT p.league_id, p.season, p.name, 'joined' AS change
FROM present p JOIN seasons s ON s.league_id = p.league_id AND s.season = p.season - 1
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.league_id = p.league_id
                  AND q.season = p.season - 1 AND q.name = p.name)
UNION ALL
SELECT p.league_id, p.season + 1, p.name, 'left'
FROM present p JOIN seasons s ON s.league_id = p.league_id AND s.season = p.season + 1
WHERE NOT EXISTS (SELECT 1 FROM present q WHERE q.league_id = p.league_id
                  AND q.season = p.season + 1 AND q.name = p.name)
