SELECT trial_id, attempt, study_id, dataset, family,
       CASE WHEN failure IS NOT NULL THEN 'failed' WHEN isfinite(val_score) THEN 'done' ELSE 'unscored' END AS status,
       if(status = 'done', val_score, NULL) AS val_score
FROM current_trials
