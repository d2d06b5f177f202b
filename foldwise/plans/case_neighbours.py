"""Per-problem k-nearest-neighbour (k-NN) and radius classifiers for the categorical cases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.operators import pattern_neighbours as neighbours
from foldwise.operators.joins import skew_join, broadcast_if_small
from foldwise.operators.ordering import first_per_group
from foldwise.operators.patterns import assign_splits, count_patterns
from foldwise.plans.classification import HAS_VALIDATION_AND_TEST, Problems
from foldwise.runtime import materialise
from foldwise.sources.outputs import Output
from foldwise.sources.tables import ATTRIBUTES, read_valid_cases

PROBLEM_KEYS = ["problem"]
PATTERN_KEYS = ["problem", "pattern"]
TRIAL_KEYS = ["problem", "method", "parameter"]

# Values of k and radii for the standalone classifiers and for the grid search.
KS, RADII = (3, 14), (0.1, 0.2, 0.4)
SEARCHED_KS = range(3, 15)
SEARCHED_RADII = (0.1, 0.2, 0.3, 0.35, 0.4, 0.45, 0.5)


def _load_train_test(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    cases = read_valid_cases(spark, data_dir)
    return cases.filter("subset = 'train'"), cases.filter("subset = 'test'")


def _predict_test_cases(
    spark: SparkSession, data_dir: str, weighting_filter: str
) -> DataFrame:
    train_cases, test_cases = _load_train_test(spark, data_dir)
    votes = neighbours.neighbour_votes(
        neighbours.nearest_cases(train_cases, PROBLEM_KEYS, ATTRIBUTES, max(KS)),
        PROBLEM_KEYS,
        KS,
    )
    return skew_join(
        test_cases, broadcast_if_small(votes.filter(weighting_filter)), PATTERN_KEYS
    )


def pairwise_distance_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the (test, training) case pairs at each distance, and how many of them have matching labels."""
    train_counts, test_counts = (
        count_patterns(assign_splits(cases))
        for cases in _load_train_test(spark, data_dir)
    )
    counts_by_distance = neighbours.cases_by_mismatches(
        train_counts, PROBLEM_KEYS, ATTRIBUTES
    ).filter("cases > 0")
    pair_counts = (
        test_counts.join(counts_by_distance, PATTERN_KEYS)
        .groupBy("problem", "mismatches")
        .agg(
            F.expr("sum(n * cases) AS pairs"),
            F.expr(
                "sum(n * if(label = 1, positives, cases - positives)) AS same_label"
            ),
        )
    )
    return pair_counts.selectExpr(
        "*",
        f"{neighbours.hamming_distance_sql('mismatches', ATTRIBUTES)} AS hamming",
        "2D * mismatches AS manhattan",
        "sqrt(2 * mismatches) AS euclidean",
    )


def neighbour_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each training case by label agreement with its three nearest neighbours, to detect label noise."""
    train_cases, _ = _load_train_test(spark, data_dir)
    scored = neighbours.with_validity(
        materialise(train_cases), PROBLEM_KEYS, ATTRIBUTES
    )
    mean_validity = broadcast_if_small(
        scored.groupBy("problem").agg(F.expr("avg(validity) AS mean_validity"))
    )
    return skew_join(scored, mean_validity, PROBLEM_KEYS).select(
        "case_id", "problem", "label", "agreeing", "validity", "mean_validity"
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test cases with uniform and distance-weighted k-NN, for k = 3 and k = 14."""
    predictions = _predict_test_cases(
        spark, data_dir, "weighting IN ('uniform', 'distance')"
    )
    return predictions.select(
        "case_id", "k", "weighting", "problem", "label", "score", "predicted"
    )


def modified_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test cases with modified k-NN, weighting each neighbour's vote by distance and label validity."""
    predictions = _predict_test_cases(spark, data_dir, "weighting = 'validity'")
    return predictions.select(
        "case_id", "k", "problem", "label", "vote_0", "vote_1", "predicted"
    )


def radius_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify test cases using all training cases within a radius, falling back to the majority class."""
    train_cases, test_cases = _load_train_test(spark, data_dir)
    counts_by_distance = neighbours.cases_by_mismatches(
        count_patterns(assign_splits(train_cases)), PROBLEM_KEYS, ATTRIBUTES
    )
    predictions = skew_join(
        test_cases,
        broadcast_if_small(
            neighbours.radius_votes(counts_by_distance, PROBLEM_KEYS, ATTRIBUTES, RADII)
        ),
        PATTERN_KEYS,
    )
    return predictions.select(
        "case_id", "radius", "problem", "label", "neighbours", "positives", "predicted"
    )


def _compute_all_votes(problems: Problems) -> DataFrame:
    """Compute each method's vote per pattern, from the ``fit`` split and from all training cases (``refit``)."""
    keys = ["problem", "refit"]
    refit_sql = "explode(if(part = 'fit', array(false, true), array(true))) AS refit"
    train_cases = problems.parted.filter("part <> 'test'").selectExpr("*", refit_sql)
    train_counts = (
        problems.packed.selectExpr("problem", "inline(cells)")
        .filter("part <> 'test'")
        .selectExpr("*", refit_sql)
    )
    nearest_neighbours = neighbours.nearest_cases(
        train_cases, keys, ATTRIBUTES, max(SEARCHED_KS)
    )
    counts_by_distance = neighbours.cases_by_mismatches(train_counts, keys, ATTRIBUTES)
    vote_cols = [*keys, "pattern", "score", "predicted"]
    knn_votes = neighbours.neighbour_votes(
        nearest_neighbours, keys, SEARCHED_KS
    ).selectExpr(
        *vote_cols,
        "decode(weighting, 'uniform', 'plain', 'distance', 'weighted', 'modified') AS method",
        "k AS parameter",
    )
    radius_votes = neighbours.radius_votes(
        counts_by_distance, keys, ATTRIBUTES, SEARCHED_RADII
    ).selectExpr(*vote_cols, "'radius' AS method", "radius AS parameter", "neighbours")
    return radius_votes.unionByName(knn_votes, allowMissingColumns=True)


def _case_weighted_mean(expr: str, condition: str) -> Column:
    return F.expr(
        f"sum(if({condition}, n * double({expr}), NULL)) / sum(if({condition}, n, NULL))"
    )


def knn_classifier_study(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare neighbour classifiers per problem, then refit and test the best one.

    Covers uniform, distance-weighted and validity-weighted k-NN, and radius classifiers.
    Writes ``trials`` (with uniform k-NN listed for every distance metric), ``radius_neighbours``, the test reports
    including the ROC curve, and ``summary``. Returns ``summary``.
    """
    problems = Problems(spark, data_dir, HAS_VALIDATION_AND_TEST, validation_share=0.2)
    scored_counts = problems.packed.selectExpr("problem", "inline(cells)").join(
        materialise(_compute_all_votes(problems)), PATTERN_KEYS
    )
    validation_filter = "NOT refit AND part = 'validation'"
    trials = materialise(
        scored_counts.groupBy(*TRIAL_KEYS).agg(
            _case_weighted_mean("label = predicted", validation_filter).alias(
                "validation_accuracy"
            ),
            _case_weighted_mean("label = predicted", "refit AND part <> 'test'").alias(
                "train_accuracy"
            ),
            _case_weighted_mean("label = predicted", "refit AND part = 'test'").alias(
                "test_accuracy"
            ),
            _case_weighted_mean("neighbours", validation_filter).alias(
                "mean_neighbours"
            ),
        )
    )
    method_priority = (
        "array_position(array('plain', 'weighted', 'modified', 'radius'), method)"
    )
    best_trials = first_per_group(
        trials, PROBLEM_KEYS, ["validation_accuracy DESC", method_priority, "parameter"]
    )
    # On one-hot features all three distance metrics rank neighbours identically, so their uniform votes are the same.
    metric_sql = "explode(if(method = 'plain', array('hamming', 'euclidean', 'manhattan'), array('hamming'))) AS metric"
    radius_trials = trials.filter("method = 'radius'").withColumnRenamed(
        "parameter", "radius"
    )
    return Output(spark, output).save_all(
        trials=trials.selectExpr(
            "problem", "method", metric_sql, "parameter", "validation_accuracy"
        ),
        radius_neighbours=radius_trials.select("problem", "radius", "mean_neighbours"),
        summary=best_trials.drop("mean_neighbours"),
        **problems.reports(
            scored_counts.filter("refit").join(best_trials, TRIAL_KEYS, "left_semi"),
            roc=True,
        ),
    )["summary"]
