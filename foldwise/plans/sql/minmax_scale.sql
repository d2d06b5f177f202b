WITH learned AS (SELECT column_name, min(value) AS low, max(value) AS high FROM finite_cells GROUP BY column_name)
SELECT * EXCLUDE (outside), outside
FROM (
    SELECT sample_id, column_name, (value - low) / if(low = high, 1, high - low) AS scaled,
           sum(if(value < low OR value > high, 1, 0)) OVER (PARTITION BY sample_id)::INT AS outside
    FROM blind_cells LEFT JOIN learned USING (column_name)
)
PIVOT (first(scaled) FOR column_name IN (x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12))
