-- Labels 'artist - song' carried by two or more distinct keys, with the key of the lowest track_id.
WITH l AS (SELECT track_id, artist, song, artist || ' - ' || song AS label FROM song_vectors)
SELECT label,
       count(DISTINCT (artist, song)) AS n_keys,
       count(*) AS n_tracks,
       arg_min(artist, track_id) AS artist,
       arg_min(song, track_id) AS song
FROM l
WHERE label IS NOT NULL
GROUP BY label
HAVING count(DISTINCT (artist, song)) >= 2
