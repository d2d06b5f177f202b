WITH levels AS (
    SELECT *, 'max_depth' AS parameter, NULL::VARCHAR AS choice, max_depth::DOUBLE AS amount
    FROM scored_trials WHERE family = 'tree'
    UNION ALL
    SELECT *, 'early_stopping', early_stopping::VARCHAR, NULL FROM scored_trials WHERE early_stopping IS NOT NULL
    UNION ALL
    SELECT *, 'c', kernel, c FROM scored_trials WHERE kernel IS NOT NULL AND isfinite(c)
)
SELECT study_id, parameter, row_number() OVER (PARTITION BY study_id, parameter ORDER BY choice, amount)::INT AS place,
       choice, amount, count(*) AS n_trials, avg(val_score) AS mean_score, stddev_pop(val_score) AS sd_score,
       max(val_score) AS max_score, avg(iterations) AS mean_iterations
FROM levels GROUP BY study_id, parameter, choice, amount
