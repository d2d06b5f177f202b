WITH learned AS (SELECT column_name, min(value) >= 0 AS chosen FROM finite_cells GROUP BY column_name),
cells AS (
    SELECT DISTINCT 'labelled' AS source, sample_id, column_name, if(isfinite(value), value, NULL) AS x
    FROM labelled_cells WHERE column_name LIKE 'x%'
    UNION ALL
    SELECT 'blind', * FROM blind_cells
)
SELECT * EXCLUDE (rejected), rejected
FROM (
    SELECT source, sample_id, column_name, if(chosen, ln(1 + if(x > -1, x, NULL)), x) AS changed,
           sum(if(chosen AND x <= -1, 1, 0)) OVER (PARTITION BY source, sample_id)::INT AS rejected
    FROM cells LEFT JOIN learned USING (column_name)
)
PIVOT (first(changed) FOR column_name IN (x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12))
