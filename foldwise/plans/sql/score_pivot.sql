SELECT study_id, gamma, c, count(*) AS n_trials, avg(val_score) AS mean_score
FROM (
    SELECT * REPLACE (try_cast(trim(gamma, ' ') AS DOUBLE) AS gamma) FROM scored_trials
    WHERE kernel = 'rbf' AND regexp_full_match(gamma, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
)
WHERE isfinite(gamma) AND isfinite(c) GROUP BY study_id, gamma, c
