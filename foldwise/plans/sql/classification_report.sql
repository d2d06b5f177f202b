WITH classes AS (
    SELECT model_id, stage, c::VARCHAR AS entry, count_if(label = c)::BIGINT AS support,
           coalesce(count_if(label = c AND predicted = c) / nullif(count_if(predicted = c), 0), 0) AS "precision",
           coalesce(count_if(label = c AND predicted = c) / nullif(support, 0), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           avg((label = predicted)::INT) AS accuracy
    FROM paired_scores, range(2) r(c) WHERE predicted IN (0, 1) GROUP BY model_id, stage, c
)
FROM classes
UNION ALL
SELECT model_id, stage, 'macro', sum(support)::BIGINT, avg("precision"), avg(recall), avg(f1), max(accuracy)
FROM classes GROUP BY model_id, stage
UNION ALL
SELECT model_id, stage, 'weighted', sum(support)::BIGINT, weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1, support), max(accuracy)
FROM classes GROUP BY model_id, stage
