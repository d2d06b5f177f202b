SELECT problem, differing AS mismatches, count(*) AS pairs, count(*) FILTER (label = neighbour_label) AS same_label,
       d AS hamming, 2 * differing::DOUBLE AS manhattan, sqrt(2 * differing) AS euclidean
FROM case_neighbours WHERE subset = 'test' GROUP BY problem, differing, d
