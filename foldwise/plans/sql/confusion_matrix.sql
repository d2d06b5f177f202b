SELECT model_id, stage, a.actual, p.predicted,
       count_if(label = a.actual AND s.predicted = p.predicted)::BIGINT AS n
FROM paired_scores s, (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)
WHERE s.predicted IN (0, 1) GROUP BY model_id, stage, a.actual, p.predicted
