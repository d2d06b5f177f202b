WITH chosen AS (SELECT least(greatest(round(cbrt(count(*))), 2), 32)::INT AS bins FROM labelled),
coded AS (
    SELECT sample_id, name,
           bins * (rank() OVER (PARTITION BY name ORDER BY value) - 1) // count(*) OVER (PARTITION BY name) AS code
    FROM labelled UNPIVOT (value FOR name IN (x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, y1, y2, y3, y4)), chosen
    WHERE isfinite(value)
),
measured AS (
    SELECT a.name AS input_name, b.name AS target, count(*) AS n,
           ln(2) * (entropy(a.code) + entropy(b.code) - entropy(100 * a.code + b.code)) AS plug_in_mi,
           count(DISTINCT 100 * a.code + b.code) - count(DISTINCT a.code) - count(DISTINCT b.code) + 1 AS freedom
    FROM coded a JOIN coded b USING (sample_id)
    WHERE a.name LIKE 'x%' AND b.name LIKE 'y%'
    GROUP BY a.name, b.name
)
SELECT input_name, target, coalesce(n, 0) AS n, bins, plug_in_mi,
       if(plug_in_mi IS NULL, NULL, greatest(plug_in_mi - freedom / (2 * measured.n), 0)) AS binned_mi
FROM (SELECT 'x' || i AS input_name, 'y' || j AS target, bins FROM range(1, 13) r(i), range(1, 5) s(j), chosen)
LEFT JOIN measured USING (input_name, target)
