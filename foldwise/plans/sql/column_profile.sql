SELECT column_name, count(x) AS n, count(*) FILTER (isinf(value)) AS n_infinite,
       100 * count(*) FILTER (value IS NULL OR isnan(value)) / count(*) AS missing_percent,
       avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS maximum,
       CASE WHEN n < 3 THEN NULL WHEN minimum = maximum THEN 0
            ELSE sqrt(n * (n - 1)) / (n - 2) * avg(gap ** 3) / avg(gap ** 2) ** 1.5 END AS skewness
FROM (
    SELECT *, if(isfinite(value), value, NULL) AS x, x - avg(x) OVER (PARTITION BY column_name) AS gap
    FROM labelled_cells
)
GROUP BY column_name
