WITH cells AS (
    SELECT sample_id, column_name, if(isfinite(value), value, NULL) AS x FROM labelled_cells
)
SELECT a.column_name AS column_a, b.column_name AS column_b, if(column_a LIKE 'x%', 'input', 'target') AS role,
       count(a.x + b.x) AS n,
       if(count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1, corr(a.x, b.x), NULL) AS r,
       coalesce(role = 'input' AND column_a[2:]::INT < column_b[2:]::INT AND abs(r) > 0.85, false) AS redundant
FROM cells a JOIN (SELECT DISTINCT * FROM cells) b ON a.sample_id = b.sample_id AND a.column_name[1] = b.column_name[1]
GROUP BY a.column_name, b.column_name
