SELECT model_id, row_number() OVER (PARTITION BY model_id ORDER BY sample_id, prediction_id)::INT AS place,
       prediction_id, sample_id, if(isfinite(COLUMNS('^x')), COLUMNS('^x'), NULL), y1, y2, y3, y4, p1, p2, p3, p4, error
FROM paired_predictions WHERE stage = 'test' QUALIFY place <= 10
