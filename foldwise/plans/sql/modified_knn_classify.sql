SELECT n.case_id, k, n.problem, n.label, sum(if(neighbour_label = 0, validity / (d + 0.00001), 0)) AS vote_0,
       sum(if(neighbour_label = 1, validity / (d + 0.00001), 0)) AS vote_1,
       if(abs(vote_1 - vote_0) <= 1e-9, arg_min(neighbour_label, place), (vote_1 > vote_0)::INT) AS predicted
FROM case_neighbours n JOIN validities v ON v.case_id = neighbour_id, (VALUES (3), (14)) sizes(k)
WHERE subset = 'test' AND place <= k GROUP BY n.case_id, k, n.problem, n.label
