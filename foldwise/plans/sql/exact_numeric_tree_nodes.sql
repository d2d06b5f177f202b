-- Each step of the recursion tries every cut of every open node, and sends its rows to the children.
WITH RECURSIVE placed AS (
    SELECT criterion, 'r' AS path, x, (y[2] > 0)::INT AS label, NULL::BIGINT AS parent_input, NULL::DOUBLE AS parent_cut
    FROM usable_labelled, unnest(['gini', 'entropy']) c(criterion)
    UNION ALL
    SELECT criterion, path || if(x[i] <= threshold, 'l', 'h'), x, label, i, threshold
    FROM placed JOIN (
        SELECT criterion, path, unnest(min({'i': i, 'threshold': threshold}))
        FROM (
            SELECT criterion, path, i, threshold, list_sum([
                if(criterion = 'gini', 2 * n[1] * n[2] / (n[1] + n[2]),
                   list_sum([own * log2((n[1] + n[2]) / own) FOR own IN n IF own > 0]))
                FOR n IN [[low_0, low_1], [all_0 - low_0, all_1 - low_1]]::DOUBLE[][]
            ]) / (all_0 + all_1) AS remaining
            FROM (
                SELECT criterion, path, i, (x[i] + lead(x[i]) OVER rising) / 2 AS threshold,
                       sum(sum(1 - label)) OVER rising AS low_0, sum(sum(label)) OVER rising AS low_1,
                       sum(sum(1 - label)) OVER whole AS all_0, sum(sum(label)) OVER whole AS all_1
                FROM placed, range(1, 13) r(i)
                GROUP BY criterion, path, i, x[i]
                WINDOW whole AS (PARTITION BY criterion, path, i), rising AS (PARTITION BY criterion, path, i ORDER BY x[i])
            )
            WHERE threshold IS NOT NULL AND all_0 > 0 AND all_1 > 0
            QUALIFY remaining <= min(remaining) OVER (PARTITION BY criterion, path) + 1e-12
        )
        GROUP BY criterion, path
    ) USING (criterion, path)
),
nodes AS (
    SELECT criterion, path, parent_input, parent_cut, sum(1 - label)::BIGINT AS count_0, sum(label)::BIGINT AS count_1,
           [avg(1 - label), avg(label)] AS shares
    FROM placed GROUP BY ALL
)
SELECT n.criterion, n.path, (length(n.path) - 1)::INT AS depth, 'x' || low.parent_input AS feature,
       low.parent_cut AS threshold, n.count_0, n.count_1,
       list_sum([if(n.criterion = 'gini', p * (1 - p), p * log2(1 / p)) FOR p IN n.shares IF p > 0]) AS impurity,
       (n.count_1 > n.count_0)::INT AS predicted
FROM nodes n LEFT JOIN nodes low ON low.criterion = n.criterion AND low.path = n.path || 'l'
