WITH kept AS (
    FROM score_thresholds WHERE stage = 'test' AND positives > 0 AND negatives > 0
    WINDOW curve AS (PARTITION BY model_id ORDER BY score DESC)
    QUALIFY coalesce(
        tp - lag(tp) OVER curve <> lead(tp) OVER curve - tp OR fp - lag(fp) OVER curve <> lead(fp) OVER curve - fp, true
    )
)
SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY score DESC) AS point, score AS threshold, tp, fp,
       tp / positives AS tpr, fp / negatives AS fpr
FROM kept
UNION ALL
SELECT DISTINCT model_id, 0, NULL, 0, 0, 0, 0 FROM kept
