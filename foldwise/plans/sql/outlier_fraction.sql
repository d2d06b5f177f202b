WITH inputs AS (
    SELECT column_name, if(isfinite(value), value, NULL) AS x,
           min(x) OVER own < max(x) OVER own AND abs(x - avg(x) OVER own) > 3 * stddev_pop(x) OVER own AS far
    FROM labelled_cells WHERE column_name LIKE 'x%' WINDOW own AS (PARTITION BY column_name)
)
SELECT *, row_number() OVER (ORDER BY fraction DESC NULLS LAST, column_name[2:]::INT)::INT AS place
FROM (
    SELECT column_name, count(x) AS n, count(*) FILTER (far) AS outliers, outliers / nullif(n, 0) AS fraction
    FROM inputs GROUP BY column_name
)
