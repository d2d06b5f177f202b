WITH per_target AS (
    SELECT model_id, stage, count(*) AS n, avg(error) AS mee, avg((actual - predicted) ** 2) AS mse,
           avg(abs(actual - predicted)) AS mae,
           if(min(actual) = max(actual), (mse = 0)::DOUBLE, 1 - mse / var_pop(actual)) AS r2
    FROM paired_targets GROUP BY model_id, stage, target
),
per_stage AS (
    SELECT model_id, stage, max(n) AS n, avg(mee) AS mee, avg(mse) AS mse, sqrt(avg(mse)) AS rmse, avg(mae) AS mae,
           avg(r2) AS r2
    FROM per_target GROUP BY model_id, stage
)
SELECT s.*, s.mse - t.mse AS mse_gap
FROM per_stage s LEFT JOIN per_stage t ON t.model_id = s.model_id AND t.stage = 'train'
