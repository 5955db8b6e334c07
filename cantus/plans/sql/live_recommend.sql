-- Live top ten by cosine for every api key, all rows sharing the key excluded, no threshold.
WITH v AS (SELECT track_id, artist, song, CAST(list_value(*COLUMNS('^f[0-9]+$')) AS DOUBLE[]) AS vec FROM song_vectors),
nz AS (SELECT * FROM v WHERE NOT list_bool_and(list_transform(vec, lambda x: x = 0))),
keys AS (SELECT DISTINCT artist, song FROM song_requests WHERE channel = 'api' AND artist IS NOT NULL AND song IS NOT NULL),
q AS (
    SELECT v.artist, v.song, arg_min(v.track_id, v.track_id) AS item_id, arg_min(v.vec, v.track_id) AS vec
    FROM v JOIN keys k ON v.artist = k.artist AND v.song = k.song
    GROUP BY v.artist, v.song
),
qnz AS (SELECT * FROM q WHERE NOT list_bool_and(list_transform(vec, lambda x: x = 0))),
p AS (
    SELECT q.artist, q.song, q.item_id, c.track_id AS similar_id, c.artist AS similar_artist, c.song AS similar_song,
           list_inner_product(q.vec, c.vec) AS cosine
    FROM qnz q JOIN nz c ON NOT (c.artist = q.artist AND c.song = q.song)
),
r AS (SELECT *, row_number() OVER (PARTITION BY artist, song ORDER BY round(cosine, 6) DESC, similar_id) AS rank FROM p)
SELECT artist, song, item_id, similar_id, similar_artist, similar_song, cosine, 1 - cosine AS distance, rank
FROM r WHERE rank <= 10
