WITH ranked AS (
    SELECT *, row_number() OVER (own ORDER BY badness, trial_id)::INT AS place, count(*) OVER own AS n_trials
    FROM scored_trials WHERE category IS NOT NULL WINDOW own AS (PARTITION BY study_id, metric, category)
),
categories AS (
    SELECT study_id, metric, category,
           row_number() OVER (PARTITION BY study_id, metric ORDER BY badness, trial_id)::INT AS category_place
    FROM ranked WHERE place = 1
)
SELECT study_id, metric, category, place, trial_id, val_score, n_trials, category_place
FROM ranked JOIN categories USING (study_id, metric, category) WHERE place <= 3
