WITH learned AS (
    SELECT column_name, median(value) AS centre, quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS spread
    FROM (SELECT DISTINCT * FROM finite_cells) GROUP BY column_name
)
FROM (
    SELECT sample_id, column_name, (value - centre) / if(spread = 0, 1, spread) AS scaled
    FROM blind_cells LEFT JOIN learned USING (column_name)
)
PIVOT (first(scaled) FOR column_name IN (x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12))
