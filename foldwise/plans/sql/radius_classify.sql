SELECT case_id, radius::DOUBLE AS radius, problem, label, count(*) FILTER (d <= radius) AS neighbours,
       count(*) FILTER (d <= radius AND neighbour_label = 1) AS positives,
       if(neighbours > 0, 2 * positives > neighbours, avg(neighbour_label) > 0.5)::INT AS predicted
FROM case_neighbours, (VALUES (0.1), (0.2), (0.4)) radii(radius)
WHERE subset = 'test' GROUP BY case_id, radius, problem, label
