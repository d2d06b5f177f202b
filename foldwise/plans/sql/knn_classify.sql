SELECT case_id, k, weighting, problem, label, weighted_avg(neighbour_label, w) AS score,
       (score > 0.5 + 1e-9)::INT AS predicted
FROM (
    SELECT *, CASE WHEN weighting = 'uniform' THEN 1
                   WHEN min(d) OVER (PARTITION BY case_id) = 0 THEN (d = 0)::DOUBLE ELSE 1 / d END AS w
    FROM case_neighbours, (VALUES (3), (14)) sizes(k), (VALUES ('uniform'), ('distance')) kinds(weighting)
    WHERE subset = 'test' AND place <= k
)
GROUP BY case_id, k, weighting, problem, label
