SELECT model_id, sample_id, row_number() OVER (PARTITION BY model_id ORDER BY sample_id) AS position,
       replace(printf('%d,%.9f,%.9f,%.9f,%.9f', sample_id, p1, p2, p3, p4), '-0.000000000', '0.000000000') AS line
FROM (
    FROM regression_predictions WHERE stage = 'blind'
    QUALIFY row_number() OVER (PARTITION BY model_id, sample_id ORDER BY scored_at DESC, prediction_id DESC) = 1
)
WHERE isfinite(p1) AND isfinite(p2) AND isfinite(p3) AND isfinite(p4)
