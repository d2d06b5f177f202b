SELECT *, n / sum(n) OVER own AS share, row_number() OVER (own ORDER BY n DESC, label) = 1 AS majority
FROM (
    SELECT problem, subset, label, count(DISTINCT case_id) AS n
    FROM categorical_cases WHERE label IS NOT NULL GROUP BY ALL
)
WINDOW own AS (PARTITION BY problem, subset)
