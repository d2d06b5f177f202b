SELECT dataset, family, model_id, avg((label = predicted)::INT) FILTER (stage = 'train') AS train_accuracy,
       avg((label = predicted)::INT) FILTER (stage = 'validation') AS validation_accuracy,
       avg((label = predicted)::INT) FILTER (stage = 'test') AS test_accuracy
FROM paired_scores JOIN fitted_models USING (model_id)
WHERE predicted IN (0, 1) GROUP BY dataset, family, model_id HAVING validation_accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, family ORDER BY validation_accuracy DESC, model_id) = 1
