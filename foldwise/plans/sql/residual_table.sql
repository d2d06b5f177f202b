SELECT prediction_id, target, model_id, sample_id, actual, predicted, actual - predicted AS residual,
       min(least(actual, predicted)) OVER plot AS range_low, max(greatest(actual, predicted)) OVER plot AS range_high
FROM paired_targets WHERE stage = 'test'
WINDOW plot AS (PARTITION BY model_id, target)
