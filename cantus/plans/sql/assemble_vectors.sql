-- Wide feature columns gathered into one float list per song, in numeric column order.
SELECT track_id, artist, song, CAST(list_value(*COLUMNS('^f[0-9]+$')) AS FLOAT[]) AS vector FROM song_vectors
