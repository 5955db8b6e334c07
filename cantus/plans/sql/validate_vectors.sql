-- Norm and status of every saved vector.
WITH v AS (SELECT track_id, CAST(list_value(*COLUMNS('^f[0-9]+$')) AS DOUBLE[]) AS vec FROM song_vectors),
n AS (
    SELECT track_id, vec, sqrt(list_sum(list_transform(vec, lambda x: x * x))) AS norm,
           list_bool_or(list_transform(vec, lambda x: isnan(x) OR isinf(x))) AS bad,
           list_bool_and(list_transform(vec, lambda x: x = 0)) AS zero
    FROM v
)
SELECT track_id, norm,
       CASE WHEN bad THEN 'non_finite' WHEN zero THEN 'zero' WHEN abs(norm - 1) <= 1e-5 THEN 'ok' ELSE 'bad_norm' END AS status
FROM n
