-- History lines with a digits-only season (after trimming spaces), season as an integer and name trimmed.
SELECT TRY_CAST(trim(season) AS INTEGER) AS season, league_id,
       regexp_replace(name, '^\s+|\s+$', '', 'g') AS name,
       rank, points, goals_for, goals_against, win, draw, lose
FROM standing_history
WHERE regexp_full_match(trim(season), '[0-9]+')
