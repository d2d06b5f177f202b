SELECT trial_id, count(*) AS folds, floor(avg(epoch))::BIGINT AS budget, min(epoch) AS earliest_best,
       max(epoch) AS latest_best, avg(val_loss) AS mean_best_loss
FROM (
    FROM epoch_log WHERE isfinite(val_loss)
    QUALIFY row_number() OVER (PARTITION BY trial_id, fold ORDER BY val_loss, epoch) = 1
)
GROUP BY trial_id
