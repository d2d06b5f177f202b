WITH lines AS (
    SELECT l_orderkey, l_linenumber, l_partkey, l_suppkey,
           if(('0x' || md5(concat('split:42:', l_orderkey, ':', l_linenumber))[:8])::BIGINT < 0.2 * 2 ** 32,
              'test', 'development') AS split
    FROM lineitem
),
categories AS (
    SELECT *, row_number() OVER (ORDER BY attribute, value) - 1 AS slot
    FROM (
        SELECT DISTINCT unnest([1, 2, 3]) AS attribute, unnest([l_orderkey, l_partkey, l_suppkey]) AS value
        FROM lines WHERE split = 'development'
    )
    WHERE value IS NOT NULL
)
SELECT lines.*, (SELECT count(*) FROM categories) AS width,
       [found FOR found IN [o.slot, p.slot, s.slot] IF found IS NOT NULL] AS slots, (3 - len(slots))::INT AS unseen
FROM lines
LEFT JOIN categories o ON o.attribute = 1 AND o.value = l_orderkey
LEFT JOIN categories p ON p.attribute = 2 AND p.value = l_partkey
LEFT JOIN categories s ON s.attribute = 3 AND s.value = l_suppkey
