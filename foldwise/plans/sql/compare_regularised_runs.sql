WITH gaps AS (
    SELECT DISTINCT trial_id, fold, epoch, train_acc - val_acc AS gap, val_acc FROM epoch_log WHERE isfinite(gap)
),
baselines AS (SELECT study_id, min(trial_id) AS baseline_id FROM current_trials WHERE alpha = 0 GROUP BY study_id)
SELECT own.trial_id, own.fold, study_id, baseline_id, count(*) AS epochs, max(own.gap) AS max_gap,
       max(base.gap) AS baseline_max_gap, arg_max(base.gap - own.gap, own.epoch) AS gap_reduction,
       arg_max(own.val_acc - base.val_acc, own.epoch) AS val_change,
       CASE WHEN gap_reduction > 0.01 THEN 'reduced' WHEN gap_reduction < -0.01 THEN 'increased' ELSE 'similar' END
           AS verdict
FROM current_trials JOIN baselines USING (study_id) JOIN gaps own USING (trial_id)
JOIN gaps base ON base.trial_id = baseline_id AND base.fold = own.fold AND base.epoch = own.epoch
WHERE isfinite(alpha) AND alpha > 0 GROUP BY own.trial_id, own.fold, study_id, baseline_id
