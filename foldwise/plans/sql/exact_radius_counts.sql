WITH deviations AS (
    SELECT list(spread ORDER BY i) AS spreads
    FROM (
        SELECT i, if(min(x[i]) = max(x[i]), 1, stddev_pop(x[i])) AS spread
        FROM usable_labelled, range(1, 13) r(i) GROUP BY i
    )
),
near AS (
    SELECT b.sample_id, sqrt(list_sum([((b.x[i] - l.x[i]) / spreads[i]) ** 2 FOR i IN range(1, 13)])) AS distance
    FROM usable_blind b, usable_labelled l, deviations
    WHERE distance <= 0.5
)
SELECT sample_id, radius, count(*) FILTER (distance <= radius) AS neighbours,
       avg(neighbours) OVER (PARTITION BY radius) AS mean_neighbours
FROM usable_blind LEFT JOIN near USING (sample_id), unnest([0.1, 0.2, 0.3, 0.35, 0.4, 0.45, 0.5]::DOUBLE[]) r(radius)
GROUP BY sample_id, radius
