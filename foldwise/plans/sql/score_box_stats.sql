WITH panels AS (
    SELECT study_id, unnest(['score_by_activation', 'score_by_stopping', 'iterations_by_stopping']) AS panel,
           unnest([activation, early_stopping::VARCHAR, early_stopping::VARCHAR]) AS level,
           unnest([val_score, val_score, iterations]) AS value
    FROM scored_trials
),
boxes AS (
    SELECT study_id, panel, level, count(*) AS n, quantile_cont(value, 0.25) AS q1, median(value) AS median,
           quantile_cont(value, 0.75) AS q3, 1.5 * (q3 - q1) + 1e-9 AS reach, list(value) AS everything
    FROM panels WHERE level IS NOT NULL AND value IS NOT NULL GROUP BY study_id, panel, level
)
SELECT study_id, panel, level, n, q1, median, q3, least(q1, list_min(inside)) AS whisker_low,
       greatest(q3, list_max(inside)) AS whisker_high, n - len(inside) AS outliers
FROM (SELECT *, [v FOR v IN everything IF v >= q1 - reach AND v <= q3 + reach] AS inside FROM boxes)
