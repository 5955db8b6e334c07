-- First problem of every stored neighbour row, or 'ok'.
WITH known AS (SELECT DISTINCT track_id FROM song_vectors),
s AS (SELECT *, count(*) OVER (PARTITION BY track_id, rank) AS reps FROM stored_neighbors)
SELECT s.track_id, s.rank, s.similar_id,
    CASE
        WHEN s.similar_id = s.track_id THEN 'self_pair'
        WHEN s.track_id NOT IN (SELECT track_id FROM known) THEN 'unknown_track'
        WHEN s.similar_id NOT IN (SELECT track_id FROM known) THEN 'unknown_neighbor'
        WHEN s.distance IS NULL OR isnan(s.distance) OR s.distance < 0 OR s.distance >= 1.1 THEN 'bad_distance'
        WHEN s.rank IS NULL OR s.rank < 1 OR s.rank > 10 OR s.reps > 1 THEN 'bad_rank'
        ELSE 'ok'
    END AS status
FROM s
