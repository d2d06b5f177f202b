SELECT *, avg(validity) OVER (PARTITION BY problem) AS mean_validity FROM validities
