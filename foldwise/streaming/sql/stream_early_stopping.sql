WITH steps AS (
    SELECT *, row_number() OVER run AS step,
           isfinite(val_loss) AND val_loss < coalesce(
               min(val_loss) FILTER (isfinite(val_loss)) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
               'inf'
           ) AS improves
    FROM (SELECT DISTINCT trial_id, fold, epoch, val_loss FROM epoch_log WHERE val_loss IS NOT NULL)
    WINDOW run AS (PARTITION BY trial_id, fold ORDER BY epoch)
),
counted AS (
    SELECT *, step - max(if(improves, step, 0)) OVER (PARTITION BY trial_id, fold ORDER BY epoch) AS stale FROM steps
)
SELECT trial_id, fold, stop_epoch, max(epoch) FILTER (improves) AS best_epoch,
       min(val_loss) FILTER (improves) AS best_val_loss, count(*) FILTER (stale IN (15, 30, 45)) AS halvings
FROM (SELECT *, min(epoch) FILTER (stale = 50) OVER (PARTITION BY trial_id, fold) AS stop_epoch FROM counted)
WHERE stop_epoch IS NULL OR epoch <= stop_epoch GROUP BY trial_id, fold, stop_epoch
