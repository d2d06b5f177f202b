SELECT *, list_reduce(
              list(loss) OVER (PARTITION BY trial_id, fold ORDER BY epoch), lambda before, x: 0.95 * before + 0.05 * x
          ) AS smoothed
FROM (SELECT DISTINCT trial_id, fold, epoch, loss FROM epoch_log WHERE isfinite(loss))
