SELECT trial_id, study_id, nullif(dataset, '') AS dataset, nullif(category, '') AS category,
       nullif(experiment, '') AS experiment,
       '(' || array_to_string(sizes, ', ') || if(len(sizes) = 1, ',)', ')') AS architecture,
       if(isfinite(alpha), alpha, NULL) AS alpha, if(isfinite(learning_rate), learning_rate, NULL) AS learning_rate,
       nullif(batch_size, '') AS batch_size, if(isfinite(train_score), train_score, NULL) AS train_score,
       if(isfinite(val_score), val_score, NULL) AS val_score, iterations, iterations < 3000 AS converged,
       nullif(failure, '') AS failure
FROM (SELECT *, [size FOR size IN layers IF size IS NOT NULL] AS sizes FROM current_trials)
