SELECT study_id, metric, row_number() OVER (PARTITION BY study_id, metric ORDER BY badness, trial_id)::INT AS place,
       trial_id, family, experiment, val_score,
       if(isfinite(train_score), if(metric = 'mee', val_score - train_score, train_score - val_score), NULL) AS gap
FROM scored_trials QUALIFY place <= 10
