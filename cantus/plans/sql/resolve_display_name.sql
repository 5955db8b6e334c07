-- Each requested page label resolved to the key of its lowest track_id.
WITH l AS (SELECT track_id, artist, song, artist || ' - ' || song AS label FROM song_vectors),
wanted AS (SELECT DISTINCT label FROM song_requests WHERE channel = 'page' AND label IS NOT NULL)
SELECT l.label, arg_min(l.artist, l.track_id) AS artist, arg_min(l.song, l.track_id) AS song, min(l.track_id) AS item_id
FROM l JOIN wanted USING (label)
GROUP BY l.label
