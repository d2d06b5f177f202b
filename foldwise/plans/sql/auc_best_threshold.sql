WITH areas AS (
    SELECT model_id, stage, avg((sign(p.score - n.score) + 1) / 2) AS auc
    FROM paired_scores p JOIN paired_scores n USING (model_id, stage)
    WHERE p.label = 1 AND n.label = 0 AND isfinite(p.score) AND isfinite(n.score) GROUP BY model_id, stage
),
best AS (
    SELECT *, tp * negatives - fp * positives AS margin FROM score_thresholds
    QUALIFY row_number() OVER (PARTITION BY model_id, stage ORDER BY margin DESC, score DESC) = 1
)
SELECT model_id, stage, positives, negatives, auc, if(margin > 0, score, NULL) AS threshold,
       if(margin > 0, tp / positives, 0 * auc) AS tpr, if(margin > 0, fp / negatives, 0 * auc) AS fpr
FROM best LEFT JOIN areas USING (model_id, stage)
