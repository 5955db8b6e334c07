-- Valid distinct requests with the song each resolves to.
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
valid AS (
    SELECT * FROM r
    WHERE (channel = 'page' AND label IS NOT NULL) OR (channel = 'api' AND artist IS NOT NULL AND song IS NOT NULL)
)
SELECT x.request_id, x.requested_at, x.received_at, x.channel,
       CASE WHEN x.channel = 'page' THEN lab.artist ELSE x.artist END AS artist,
       CASE WHEN x.channel = 'page' THEN lab.song ELSE x.song END AS song,
       CASE WHEN x.channel = 'page' THEN lab.item_id ELSE kf.item_id END AS item_id
FROM valid x
LEFT JOIN lab ON x.channel = 'page' AND lab.label = x.label
LEFT JOIN kf ON x.channel = 'api' AND kf.artist = x.artist AND kf.song = x.song
