WITH accuracies AS (
    SELECT model_id, avg((label = predicted)::INT) FILTER (stage = 'train') AS train_accuracy,
           avg((label = predicted)::INT) FILTER (stage = 'validation') AS validation_accuracy,
           avg((label = predicted)::INT) FILTER (stage = 'test') AS test_accuracy,
           (train_accuracy - validation_accuracy)::DECIMAL(16, 14) AS slip,
           (train_accuracy - test_accuracy)::DECIMAL(16, 14) AS gap
    FROM paired_scores WHERE predicted IN (0, 1) GROUP BY model_id
)
SELECT model_id, dataset, family, train_accuracy, validation_accuracy, test_accuracy,
       CASE WHEN slip > 0.05 THEN 'overfit' WHEN slip < -0.02 THEN 'unusual' WHEN slip <= 1 THEN 'good' END
           AS validation_verdict,
       CASE WHEN gap IS NULL THEN NULL
            WHEN family = 'tree' THEN CASE WHEN gap > 0.10 THEN 'significant' WHEN gap > 0.05 THEN 'moderate'
                                           WHEN gap < 0 THEN 'test_better' ELSE 'good' END
            WHEN gap < 0.02 THEN 'excellent' WHEN gap < 0.05 THEN 'good' WHEN gap < 0.10 THEN 'moderate'
            ELSE 'significant' END AS gap_verdict,
       CASE WHEN test_accuracy = 1 THEN 'perfect' WHEN test_accuracy::DECIMAL(16, 14) < 0.95 THEN 'suboptimal'
            WHEN test_accuracy < 1 THEN 'good' END AS test_verdict
FROM accuracies LEFT JOIN fitted_models USING (model_id)
