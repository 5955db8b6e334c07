-- Cosine and 0-100 match percentage of every stored row.
SELECT track_id, rank, similar_id,
       1 - distance * distance / 2 AS cosine,
       CAST(least(100, greatest(0, floor(round(100 * (1 - distance * distance / 2), 4)))) AS INTEGER) AS match_pct
FROM stored_neighbors
