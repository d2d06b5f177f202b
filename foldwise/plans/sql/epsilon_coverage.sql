SELECT model_id, stage, target, epsilon, count(*) AS n,
       count_if(abs(actual - predicted) <= epsilon)::BIGINT AS inside, 100 * inside / n AS percent_inside
FROM paired_targets JOIN fitted_models USING (model_id)
WHERE isfinite(epsilon) GROUP BY model_id, stage, target, epsilon
