SELECT model_id, day, count(*) AS n, avg(error) AS mee, avg(error ** 2) / 4 AS mse,
       sum(sum(error)) OVER so_far / sum(count(*)) OVER so_far AS running_mee
FROM (SELECT *, scored_at::DATE AS day FROM paired_predictions) GROUP BY model_id, day
WINDOW so_far AS (PARTITION BY model_id ORDER BY day)
