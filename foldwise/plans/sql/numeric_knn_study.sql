WITH placed AS (
    SELECT sample_id, x, (y[2] > 0)::INT AS label, count(*) OVER (PARTITION BY y[2] > 0) AS n,
           row_number() OVER (PARTITION BY y[2] > 0 ORDER BY md5('split:42:' || sample_id)) AS position,
           CASE WHEN position <= n // 5 THEN 'test' WHEN position <= n // 5 + (n - n // 5) // 5 THEN 'validation'
                ELSE 'fit' END AS split
    FROM usable_labelled
),
-- The rows that are fitted to score each of the two splits.
fitted AS (
    SELECT scores, sample_id, x, label FROM placed, unnest(['validation', 'test']) s(scores)
    WHERE split NOT IN ('test', scores)
),
deviations AS (
    SELECT scores, list(spread ORDER BY i) AS spreads
    FROM (
        SELECT scores, i, if(min(x[i]) = max(x[i]), 1, stddev_pop(x[i])) AS spread
        FROM fitted, range(1, 13) r(i) GROUP BY ALL
    )
    GROUP BY ALL
),
pairs AS (
    SELECT scores, q.split, q.sample_id, q.label, f.sample_id AS other_id, f.label AS other_label,
           sqrt(list_sum([((q.x[i] - f.x[i]) / spreads[i]) ** 2 FOR i IN range(1, 13)])) AS d
    FROM placed q, fitted f JOIN deviations USING (scores)
),
trust AS (
    SELECT scores, sample_id AS other_id, list_sum(arg_min((label = other_label)::INT, (d, other_id), 3)) / 3 AS validity
    FROM pairs WHERE sample_id != pairs.other_id GROUP BY scores, sample_id
),
nearest AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY d, other_id) AS place,
           min(d) OVER (PARTITION BY sample_id) AS least
    FROM pairs LEFT JOIN trust USING (scores, other_id) WHERE split = scores
),
votes AS (
    SELECT split, sample_id, label, method, k::DOUBLE AS parameter, other_label, place,
           CASE method WHEN 'plain' THEN 1 WHEN 'weighted' THEN if(least = 0, (d = 0)::INT, 1 / d)
                ELSE coalesce(validity, 0) / (d + 0.00001) END AS weight
    FROM (FROM nearest WHERE place <= 14), unnest(['plain', 'weighted', 'modified']) m(method), range(3, 15) r(k)
    WHERE place <= k
    UNION ALL
    SELECT split, sample_id, label, 'radius', radius, other_label, place, 1
    FROM nearest, unnest([0.1, 0.2, 0.3, 0.35, 0.4, 0.45, 0.5]::DOUBLE[]) r(radius) WHERE d <= radius OR least > radius
),
scored AS (
    SELECT split, method, sample_id, label, parameter, sum(weight * other_label) / nullif(sum(weight), 0) AS score,
           sum(weight * (2 * other_label - 1)) AS margin,
           if(abs(margin) <= 1e-9, if(method = 'modified', arg_min(other_label, place), 0), (margin > 0)::INT) AS predicted
    FROM votes GROUP BY split, method, sample_id, label, parameter
),
finalists AS (
    SELECT method, parameter, avg((predicted = label)::INT) AS validation_accuracy
    FROM scored WHERE split = 'validation' GROUP BY method, parameter
    QUALIFY row_number() OVER (PARTITION BY method ORDER BY validation_accuracy DESC, parameter) = 1
)
SELECT method, sample_id, label, parameter, validation_accuracy,
       rank() OVER (
           ORDER BY validation_accuracy DESC, list_position(['plain', 'weighted', 'modified', 'radius'], method)
       ) = 1 AS chosen,
       score, predicted
FROM scored JOIN finalists USING (method, parameter) WHERE split = 'test'
