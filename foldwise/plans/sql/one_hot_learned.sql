WITH cells AS (
    FROM (SELECT DISTINCT * FROM categorical_cases)
    UNPIVOT INCLUDE NULLS (value FOR attribute IN (a1, a2, a3, a4, a5, a6))
),
categories AS (
    SELECT problem, attribute, list(DISTINCT value ORDER BY value) AS known
    FROM cells WHERE subset = 'train' AND value IS NOT NULL GROUP BY problem, attribute
)
SELECT case_id, problem, flatten(list(flags ORDER BY attribute)) AS encoded,
       flatten(list(flags[2:] ORDER BY attribute)) AS drop_first, count_if(NOT list_contains(flags, 1))::INT AS unseen
FROM (
    SELECT *, coalesce([if(category = value, 1, 0) FOR category IN known], []) AS flags
    FROM cells LEFT JOIN categories USING (problem, attribute)
)
GROUP BY case_id, problem
