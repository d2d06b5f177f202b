WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY study_id ORDER BY val_score DESC, trial_id)::INT AS place
    FROM scored_trials
    WHERE family = 'mlp' AND layers IS NOT NULL AND activation IS NOT NULL AND early_stopping IS NOT NULL
      AND isfinite(alpha) AND isfinite(learning_rate)
),
firsts AS (
    SELECT *, min(place) OVER (PARTITION BY study_id, layers) AS first_layers,
           min(place) OVER (PARTITION BY study_id, activation) AS first_activation
    FROM ranked
),
coded AS (
    SELECT study_id, place, trial_id,
           dense_rank() OVER (PARTITION BY study_id ORDER BY first_layers)::INT - 1 AS layers_code,
           dense_rank() OVER (PARTITION BY study_id ORDER BY first_activation)::INT - 1 AS activation_code,
           layers_code AS layers_axis, activation_code AS activation_axis, alpha AS alpha_axis,
           learning_rate AS rate_axis, early_stopping::INT AS stopping_axis, val_score AS score_axis
    FROM firsts
)
SELECT study_id, place, trial_id, layers_code, activation_code,
       ifnull(
           (COLUMNS('_axis') - min(COLUMNS('_axis')) OVER study)
           / nullif(max(COLUMNS('_axis')) OVER study - min(COLUMNS('_axis')) OVER study, 0), 0
       )
FROM coded WHERE place <= 15 WINDOW study AS (PARTITION BY study_id)
