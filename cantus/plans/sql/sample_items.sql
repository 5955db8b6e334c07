-- The seeded sample: the 10,000 items with the smallest md5('42:' || item_id), ties by id.
WITH items AS (
    SELECT DISTINCT track_id AS item_id, artist, song
    FROM lyrics
    WHERE artist IS NOT NULL AND artist <> '' AND song IS NOT NULL AND song <> '' AND text IS NOT NULL AND text <> ''
)
SELECT item_id, artist, song
FROM items
ORDER BY md5('42:' || CAST(item_id AS VARCHAR)), item_id
LIMIT 10000
