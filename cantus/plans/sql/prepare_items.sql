-- Cleaned items: complete rows, one per track, text stripped of edge white space and cut to 2,000 code points.
SELECT DISTINCT
    track_id AS item_id,
    artist,
    song,
    substring(regexp_replace(regexp_replace(text, '^[\t\n\v\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ''), '[\t\n\v\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', ''), 1, 2000) AS text
FROM lyrics
WHERE artist IS NOT NULL AND artist <> ''
  AND song IS NOT NULL AND song <> ''
  AND text IS NOT NULL AND text <> ''
