-- Cleaned views of the tables, which every statement in this folder may use.
WITH labelled AS (SELECT DISTINCT * FROM labelled_samples),
blind AS (SELECT DISTINCT * FROM blind_samples),
labelled_vectors AS (
    SELECT sample_id, [x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12] AS x, [y1, y2, y3, y4] AS y FROM labelled
),
blind_vectors AS (SELECT sample_id, [x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12] AS x FROM blind),
usable_labelled AS (SELECT * FROM labelled_vectors WHERE len([v FOR v IN x || y IF isfinite(v)]) = 16),
usable_blind AS (SELECT * FROM blind_vectors WHERE len([v FOR v IN x IF isfinite(v)]) = 12),
labelled_cells AS (
    FROM labelled_samples UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, y1, y2, y3, y4)
    )
),
finite_cells AS (SELECT * FROM labelled_cells WHERE isfinite(value)),
blind_cells AS (
    SELECT sample_id, column_name, if(isfinite(value), value, NULL) AS value
    FROM blind UNPIVOT INCLUDE NULLS (value FOR column_name IN (x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12))
),
input_ranges AS (
    SELECT list(span ORDER BY i) AS spans
    FROM (SELECT i, coalesce(nullif(max(x[i]) - min(x[i]), 0), 1) AS span FROM usable_labelled, range(1, 13) r(i) GROUP BY i)
),
blind_neighbours AS (
    SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY distance, neighbour_id)::INT AS place
    FROM (
        SELECT b.sample_id, l.sample_id AS neighbour_id, l.y,
               sqrt(list_sum([((b.x[i] - l.x[i]) / spans[i]) ** 2 FOR i IN range(1, 13)])) AS distance
        FROM usable_blind b, usable_labelled l, input_ranges
    )
),
cases AS (
    SELECT DISTINCT case_id, problem, subset, label, concat(a1, a2, a3, a4, a5, a6) AS codes
    FROM categorical_cases
    WHERE label IN (0, 1) AND a1 BETWEEN 1 AND 3 AND a2 BETWEEN 1 AND 3 AND a3 BETWEEN 1 AND 2
      AND a4 BETWEEN 1 AND 3 AND a5 BETWEEN 1 AND 4 AND a6 BETWEEN 1 AND 2
),
case_neighbours AS (
    SELECT c.*, t.case_id AS neighbour_id, t.label AS neighbour_label, hamming(c.codes, t.codes)::INT AS differing,
           2 * differing / 17 AS d,
           row_number() OVER (PARTITION BY c.case_id ORDER BY hamming(c.codes, t.codes), t.case_id) AS place
    FROM cases c JOIN cases t ON t.problem = c.problem AND t.subset = 'train' AND t.case_id <> c.case_id
),
validities AS (
    SELECT case_id, problem, label, count_if(label = neighbour_label)::INT AS agreeing, agreeing / 3 AS validity
    FROM (
        SELECT case_id, problem, label, coalesce(neighbour_label, -1) AS neighbour_label
        FROM cases LEFT JOIN (SELECT case_id, neighbour_label FROM case_neighbours WHERE place <= 3) USING (case_id)
        WHERE subset = 'train'
    )
    GROUP BY case_id, problem, label
),
paired_predictions AS (
    SELECT *, sqrt((y1 - p1) ** 2 + (y2 - p2) ** 2 + (y3 - p3) ** 2 + (y4 - p4) ** 2) AS error
    FROM (SELECT DISTINCT * FROM regression_predictions) JOIN labelled USING (sample_id)
    WHERE stage <> 'blind' AND isfinite(error)
),
paired_targets AS (
    SELECT prediction_id, model_id, sample_id, stage, error, unnest(['y1', 'y2', 'y3', 'y4']) AS target,
           unnest([y1, y2, y3, y4]) AS actual, unnest([p1, p2, p3, p4]) AS predicted
    FROM paired_predictions
),
paired_scores AS (
    FROM (SELECT DISTINCT * FROM class_scores)
    JOIN (SELECT DISTINCT case_id, label FROM categorical_cases WHERE label IN (0, 1)) USING (case_id)
),
score_thresholds AS (
    SELECT model_id, stage, score, sum(label) AS ones, sum(1 - label) AS zeros,
           sum(sum(label)) OVER falling::BIGINT AS tp, sum(sum(1 - label)) OVER falling::BIGINT AS fp,
           sum(sum(label)) OVER whole::BIGINT AS positives, sum(sum(1 - label)) OVER whole::BIGINT AS negatives
    FROM paired_scores WHERE isfinite(score) GROUP BY model_id, stage, score
    WINDOW whole AS (PARTITION BY model_id, stage), falling AS (PARTITION BY model_id, stage ORDER BY score DESC)
),
current_trials AS (FROM trials QUALIFY row_number() OVER (PARTITION BY trial_id ORDER BY attempt DESC) = 1),
scored_trials AS (
    SELECT *, if(metric = 'mee', val_score, -val_score) AS badness FROM current_trials WHERE isfinite(val_score)
)
