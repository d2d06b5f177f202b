"""Reports on the trial and epoch logs of earlier searches. Only each trial's latest attempt is used."""

from pyspark.sql import DataFrame, SparkSession

from foldwise.functions.expressions import decimal_or_null, is_finite
from foldwise.operators import histories, trials
from foldwise.operators.encoding import ordinal_encode_by_appearance
from foldwise.operators.ordering import top_per_group
from foldwise.sources.outputs import Output
from foldwise.sources.tables import read_table


def _load_scored_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    return trials.scored_trials(read_table(spark, data_dir, "trials"))


def trial_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten trials of each search, with the gap between their training and validation scores."""
    top_trials_df = trials.leaderboard(
        _load_scored_trials(spark, data_dir), ["study_id", "metric"], 10
    )
    return top_trials_df.select(
        "study_id",
        "metric",
        "place",
        "trial_id",
        "family",
        "experiment",
        "val_score",
        "gap",
    )


def top_trials_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rank the top three trials per varied factor, kernel or criterion in each search."""
    return trials.best_per_category(
        _load_scored_trials(spark, data_dir), ["study_id", "metric"], 3
    )


def parameter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how tree depth, early stopping and kernel cost affect the validation score within each search."""
    levels_df = _load_scored_trials(spark, data_dir).selectExpr(
        "study_id",
        "val_score",
        "iterations",
        f"""stack(3, 'max_depth', family = 'tree', string(NULL), double(max_depth),
                     'early_stopping', early_stopping IS NOT NULL, string(early_stopping), double(NULL),
                     'c', kernel IS NOT NULL AND {is_finite("c")}, kernel, c)
            AS (parameter, applies, choice, amount)""",
    )
    return trials.level_effects(levels_df.filter("applies"), ["study_id", "parameter"])


def score_pivot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each search's mean validation score by numeric gamma and cost, for RBF kernels.

    Writes the long-format ``cells`` and the pivoted ``wide`` table with one column per cost. Returns ``cells``.
    """
    rbf_df = _load_scored_trials(spark, data_dir).filter("kernel = 'rbf'")
    numeric_df = rbf_df.selectExpr(
        "study_id", f"{decimal_or_null('trim(gamma)')} AS gamma", "c", "val_score"
    )
    mean_scores_df = trials.mean_scores(
        numeric_df.filter(is_finite("gamma", "c")), ["study_id", "gamma", "c"]
    )
    with Output(spark, output).publish() as version:
        cells_df = version.save("cells", mean_scores_df)
        version.save("wide", trials.pivot_scores(cells_df, ["study_id", "gamma"], "c"))
    return cells_df


def score_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per search: score by activation, and score and iterations by early stopping."""
    panels_df = _load_scored_trials(spark, data_dir).selectExpr(
        "study_id",
        """stack(3, 'score_by_activation', activation, val_score,
                    'score_by_stopping', string(early_stopping), val_score,
                    'iterations_by_stopping', string(early_stopping), double(iterations)) AS (panel, level, value)""",
    )
    return trials.box_statistics(
        panels_df.dropna(subset=["level", "value"]), ["study_id", "panel", "level"]
    )


def parallel_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the hyperparameters and scores of each search's top 15 MLPs for a parallel coordinates plot."""
    mlp_df = _load_scored_trials(spark, data_dir).filter(
        f"family = 'mlp' AND {is_finite('alpha', 'learning_rate')}"
    )
    complete_df = mlp_df.dropna(subset=["layers", "activation", "early_stopping"])
    top_trials_df = top_per_group(
        complete_df, ["study_id"], ["val_score DESC", "trial_id"], 15
    )
    encoded_df = ordinal_encode_by_appearance(
        top_trials_df, ["study_id"], "place", ["layers", "activation"]
    )
    axes = {
        "layers_axis": "layers_code",
        "activation_axis": "activation_code",
        "alpha_axis": "alpha",
        "rate_axis": "learning_rate",
        "stopping_axis": "early_stopping",
        "score_axis": "val_score",
    }
    scaled_df = trials.min_max_scale_axes(encoded_df, ["study_id"], axes)
    return scaled_df.select(
        "study_id", "place", "trial_id", "layers_code", "activation_code", *axes
    )


def smoothed_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each run's finite training losses with an exponential moving average (factor 0.95)."""
    losses_df = read_table(spark, data_dir, "epoch_log").select(
        "trial_id", "fold", "epoch", "loss"
    )
    return histories.smooth(
        losses_df.filter(is_finite("loss")).distinct(), ["trial_id", "fold"], "loss"
    )


def epoch_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trial's number of refit epochs from the best epochs of its folds."""
    return histories.epoch_budgets(
        read_table(spark, data_dir, "epoch_log"), ["trial_id"]
    )


def compare_regularised_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check whether each regularised run overfits less than its search's unregularised run. Writes per-epoch ``gaps``."""
    latest_df = trials.get_latest_attempts(read_table(spark, data_dir, "trials"))
    gaps_df = histories.matched_gaps(
        latest_df, read_table(spark, data_dir, "epoch_log")
    )
    return histories.compare_gaps(Output(spark, output).save_all(gaps=gaps_df)["gaps"])
