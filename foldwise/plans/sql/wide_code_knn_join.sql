WITH learned AS (
    SELECT DISTINCT i, x[i] AS value, count(*) OVER (PARTITION BY i ORDER BY x[i]) AS upto,
           count(*) OVER (PARTITION BY i) AS n
    FROM usable_labelled, range(1, 13) r(i)
),
cells AS (
    SELECT is_blind, sample_id, i, x[i] AS value
    FROM (SELECT true AS is_blind, sample_id, x FROM usable_blind UNION ALL SELECT false, sample_id, x FROM usable_labelled),
         range(1, 13) r(i)
),
coded AS (
    SELECT is_blind, sample_id, string_agg(least(7, coalesce(8 * upto // n, 0))::TEXT, '' ORDER BY cells.i) AS codes
    FROM cells ASOF LEFT JOIN learned ON cells.i = learned.i AND cells.value > learned.value
    GROUP BY ALL
)
SELECT b.sample_id,
       row_number() OVER (PARTITION BY b.sample_id ORDER BY hamming(b.codes, l.codes), l.sample_id)::INT AS place,
       l.sample_id AS neighbour_id, hamming(b.codes, l.codes)::INT AS differing
FROM coded b, coded l
WHERE b.is_blind AND NOT l.is_blind
QUALIFY place <= 14
