SELECT problem, subset, 'a' || i AS column_name, count(*) AS n, avg(x) AS mean, stddev_samp(x) AS sd,
       min(x)::DOUBLE AS minimum, quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
       max(x)::DOUBLE AS maximum, list(DISTINCT x ORDER BY x) AS seen
FROM (SELECT *, codes[i]::INT AS x FROM cases, range(1, 7) r(i))
GROUP BY problem, subset, i
