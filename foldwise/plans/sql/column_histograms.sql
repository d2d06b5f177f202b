WITH layout AS (
    SELECT column_name, max(value) - min(value) AS width, if(width = 0, 1, width) AS span,
           if(width = 0, min(value) - 0.5, min(value)) AS origin,
           nullif(quantile_cont(value, 0.75) - quantile_cont(value, 0.25), 0) AS iqr,
           if(width = 0, 1, ceil(greatest(log2(count(*)) + 1, width / (2 * iqr * count(*) ** (-1 / 3)))))::BIGINT AS bins
    FROM finite_cells GROUP BY column_name
)
SELECT column_name, bin, bins, origin + bin * span / bins AS low, origin + (bin + 1) * span / bins AS high,
       count(*) AS n_values
FROM (
    SELECT *, least(floor(bins * (value - origin) / span)::BIGINT, bins - 1) AS bin
    FROM finite_cells JOIN layout USING (column_name)
)
GROUP BY ALL
