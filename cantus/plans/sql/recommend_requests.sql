-- Every logged request answered: stored rows of its key if any, else the live top ten.
WITH r AS (SELECT DISTINCT * FROM song_requests),
v AS (SELECT track_id, artist, song, CAST(list_value(*COLUMNS('^f[0-9]+$')) AS DOUBLE[]) AS vec FROM song_vectors),
vz AS (SELECT *, NOT list_bool_and(list_transform(vec, lambda x: x = 0)) AS nz FROM v),
lab AS (
    SELECT artist || ' - ' || song AS label, arg_min(artist, track_id) AS artist, arg_min(song, track_id) AS song,
           min(track_id) AS item_id
    FROM v WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1
),
kf AS (
    SELECT artist, song, min(track_id) AS item_id, arg_min(nz, track_id) AS qnz, arg_min(vec, track_id) AS qvec,
           sum(CASE WHEN nz THEN 1 ELSE 0 END) AS nzrows
    FROM vz GROUP BY artist, song
),
tot AS (SELECT count(*) AS n FROM vz WHERE nz),
sk AS (SELECT DISTINCT artist, song FROM stored_neighbors),
res AS (
    SELECT r.request_id, r.channel, r.requested_at, r.received_at,
        CASE WHEN r.channel = 'page' THEN lab.artist ELSE r.artist END AS artist,
        CASE WHEN r.channel = 'page' THEN lab.song ELSE r.song END AS song,
        CASE WHEN r.channel NOT IN ('page', 'api') THEN 'invalid_channel'
             WHEN r.channel = 'page' AND lab.label IS NULL THEN 'unknown_label'
             WHEN r.channel = 'api' AND (r.artist IS NULL OR r.song IS NULL) THEN 'missing_song'
             WHEN r.channel = 'api' AND k0.artist IS NULL THEN 'unknown_key' END AS reason
    FROM r
    LEFT JOIN lab ON r.channel = 'page' AND lab.label = r.label
    LEFT JOIN kf k0 ON r.channel = 'api' AND k0.artist = r.artist AND k0.song = r.song
),
outcomes AS (
    SELECT res.*,
        CASE WHEN res.reason IS NOT NULL THEN res.reason
             WHEN sk.artist IS NOT NULL THEN 'stored'
             WHEN NOT kf.qnz THEN 'zero_vector'
             WHEN (SELECT n FROM tot) - kf.nzrows <= 0 THEN 'no_candidates'
             ELSE 'live' END AS outcome
    FROM res
    LEFT JOIN sk ON sk.artist = res.artist AND sk.song = res.song
    LEFT JOIN kf ON kf.artist = res.artist AND kf.song = res.song
),
served AS (SELECT * FROM outcomes WHERE outcome IN ('stored', 'live')),
wanted AS (SELECT DISTINCT artist, song FROM served),
stored_rows AS (
    SELECT s.artist, s.song, 'stored' AS origin, s.track_id AS item_id, s.similar_id, s.similar_artist, s.similar_song,
           s.distance, s.rank, 1 - s.distance * s.distance / 2 AS cosine
    FROM stored_neighbors s JOIN wanted w ON s.artist = w.artist AND s.song = w.song
),
live_keys AS (
    SELECT w.artist, w.song FROM wanted w
    WHERE NOT EXISTS (SELECT 1 FROM sk WHERE sk.artist = w.artist AND sk.song = w.song)
),
q AS (
    SELECT kf.artist, kf.song, kf.item_id, kf.qvec FROM kf JOIN live_keys l ON kf.artist = l.artist AND kf.song = l.song
    WHERE kf.qnz
),
lp AS (
    SELECT q.artist, q.song, q.item_id, c.track_id AS similar_id, c.artist AS similar_artist, c.song AS similar_song,
           list_inner_product(q.qvec, c.vec) AS cosine
    FROM q JOIN vz c ON c.nz AND NOT (c.artist = q.artist AND c.song = q.song)
),
lr AS (SELECT *, row_number() OVER (PARTITION BY artist, song ORDER BY round(cosine, 6) DESC, similar_id) AS rank FROM lp),
live_rows AS (
    SELECT artist, song, 'live' AS origin, item_id, similar_id, similar_artist, similar_song, 1 - cosine AS distance,
           rank, cosine
    FROM lr WHERE rank <= 10
),
key_rows AS (
    SELECT *, CAST(least(100, greatest(0, floor(round(100 * cosine, 4)))) AS INTEGER) AS match_pct
    FROM (SELECT * FROM stored_rows UNION ALL SELECT * FROM live_rows)
)
SELECT s.request_id, s.channel, k.artist, k.song, k.origin, k.item_id, k.similar_id, k.similar_artist, k.similar_song,
       k.distance, k.rank, k.cosine, k.match_pct
FROM served s JOIN key_rows k ON s.artist = k.artist AND s.song = k.song
