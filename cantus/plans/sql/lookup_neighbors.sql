-- Stored rows of every key requested through the api.
WITH keys AS (SELECT DISTINCT artist, song FROM song_requests WHERE channel = 'api' AND artist IS NOT NULL AND song IS NOT NULL)
SELECT s.artist, s.song, s.track_id AS item_id, s.similar_id, s.similar_artist, s.similar_song, s.distance, s.rank
FROM stored_neighbors s JOIN keys k ON s.artist = k.artist AND s.song = k.song
