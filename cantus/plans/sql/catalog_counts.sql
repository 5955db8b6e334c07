-- One-row run report over the catalog and the two saved tables.
WITH items AS (
    SELECT DISTINCT track_id
    FROM lyrics
    WHERE artist IS NOT NULL AND artist <> '' AND song IS NOT NULL AND song <> '' AND text IS NOT NULL AND text <> ''
),
v AS (SELECT list_value(*COLUMNS('^f[0-9]+$')) AS vec FROM song_vectors)
SELECT
    (SELECT count(*) FROM lyrics) AS lyrics_rows,
    (SELECT count(DISTINCT track_id) FROM lyrics) AS tracks,
    (SELECT count(*) FROM items) AS items,
    (SELECT count(*) FROM song_vectors) AS vector_rows,
    (SELECT count(*) FROM v WHERE list_bool_and(list_transform(vec, lambda x: x = 0))) AS zero_vectors,
    (SELECT count(DISTINCT track_id) FROM stored_neighbors) AS stored_tracks,
    (SELECT count(*) FROM stored_neighbors) AS stored_rows
