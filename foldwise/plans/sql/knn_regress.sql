WITH weighted AS (
    SELECT *, if(min(distance) OVER (PARTITION BY sample_id) = 0, (distance = 0)::DOUBLE, 1 / distance) AS w
    FROM blind_neighbours WHERE place <= 4
)
SELECT sample_id, weighted_avg(y[1], w) AS p1, weighted_avg(y[2], w) AS p2, weighted_avg(y[3], w) AS p3,
       weighted_avg(y[4], w) AS p4
FROM blind LEFT JOIN weighted USING (sample_id) GROUP BY sample_id
