WITH cells AS (
    SELECT DISTINCT sample_id, column_name, if(isfinite(value), value, NULL) AS x,
           if(('0x' || md5('split:42:' || sample_id)[:8])::BIGINT < 0.2 * 2 ** 32, 'test', 'development') AS split
    FROM labelled_cells
),
learned AS (
    SELECT column_name, avg(x) AS centre, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM cells WHERE split = 'development' GROUP BY column_name
)
FROM (SELECT sample_id, split, column_name, (x - centre) / spread AS scaled FROM cells JOIN learned USING (column_name))
PIVOT (first(scaled) FOR column_name IN (x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, y1, y2, y3, y4))
