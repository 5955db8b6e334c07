-- Distinct labels numbered in code-point order.
WITH l AS (SELECT DISTINCT artist || ' - ' || song AS label FROM song_vectors WHERE artist IS NOT NULL AND song IS NOT NULL)
SELECT label, row_number() OVER (ORDER BY label COLLATE "binary") AS position FROM l
