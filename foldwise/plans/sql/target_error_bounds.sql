WITH samples AS (SELECT sample_id, [y1, y2, y3, y4] AS y FROM labelled WHERE isfinite(y1 + y2 + y3 + y4)),
centroid AS (SELECT [avg(y[1]), avg(y[2]), avg(y[3]), avg(y[4])] AS mean FROM samples),
nearest AS (
    SELECT min(list_distance(a.y, b.y)) AS distance
    FROM samples a JOIN samples b ON a.sample_id <> b.sample_id GROUP BY a.sample_id
)
SELECT count(*) AS n, (SELECT avg(distance) FROM nearest) AS optimistic_mee,
       avg(list_distance(y, mean)) AS pessimistic_mee
FROM samples, centroid
