-- Names of one league equal after trimming and lower-casing but written differently.
SELECT league_id, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS folded,
       list_sort(list(DISTINCT name)) AS variants, count(*) AS lines
FROM standing_history
GROUP BY ALL
HAVING count(DISTINCT name) >= 2
