-- Distinct raw history lines, nulls equal, with the number of copies.
SELECT season, league_id, name, rank, points, goals_for, goals_against, win, draw, lose,
       count(*) AS copies
FROM standing_history
GROUP BY ALL
