"""Analysis of the hyperparameter search trial log. The data may be heavily skewed towards one study."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.expressions import finite_or_null, is_finite, over, quoted
from foldwise.operators.joins import skew_join
from foldwise.operators.ordering import Ordered, first_per_group, top_per_group
from foldwise.operators.quantiles import grouped_quartiles

# Sorts the best trial first: lower is better for 'mee', and higher is better for every other metric.
VALIDATION_LOSS_SQL = "if(metric = 'mee', val_score, -val_score)"

# Trial IDs are assigned in start order, so updates to active trials touch only a few buckets of a stored table.
TRIAL_BUCKET = "trial_id div 4096"


def get_latest_attempts(trials: DataFrame) -> DataFrame:
    """Deduplicate the trial log, keeping the latest attempt of each trial."""
    return first_per_group(trials, ["trial_id"], ["attempt DESC"])


def scored_trials(trials: DataFrame) -> DataFrame:
    """Return the latest attempts that have a finite validation score, with no fallback to earlier attempts."""
    return get_latest_attempts(trials).filter(is_finite("val_score"))


def with_status(trials: DataFrame) -> DataFrame:
    """Add ``status`` and set ``val_score`` to null unless the trial is done, so that a failure never scores 0."""
    status_sql = f"if(failure IS NOT NULL, 'failed', if({is_finite('val_score')}, 'done', 'unscored'))"
    score_sql = f"if({status_sql} = 'done', val_score, NULL)"
    return trials.withColumns(
        {"status": F.expr(status_sql), "val_score": F.expr(score_sql)}
    )


def leaderboard(scored: DataFrame, keys: Sequence[str], top_n: int) -> DataFrame:
    """Return the top trials per group, with ``gap`` measuring how much worse validation is than training."""
    gap_sql = f"if(metric = 'mee', 1, -1) * (val_score - {finite_or_null('train_score')}) + 0 AS gap"
    return top_per_group(
        scored, keys, [VALIDATION_LOSS_SQL, "trial_id"], top_n
    ).selectExpr("*", gap_sql)


def best_per_category(scored: DataFrame, keys: Sequence[str], top_n: int) -> DataFrame:
    """Return the top trials per ``category``, with the category's trial count and rank within its group."""
    category_keys = [*keys, "category"]
    trials = scored.dropna(subset="category").selectExpr(
        *category_keys, "trial_id", "val_score", f"{VALIDATION_LOSS_SQL} AS badness"
    )
    category_stats = trials.groupBy(*category_keys).agg(
        F.expr("count(*) AS n_trials"), F.expr("min(struct(badness, trial_id)) AS best")
    )
    ranked_categories = Ordered.by_range(category_stats, keys, ["best"]).numbered(
        "category_place"
    )
    top_trials = top_per_group(trials, category_keys, ["badness", "trial_id"], top_n)
    return skew_join(top_trials, ranked_categories, category_keys).selectExpr(
        *category_keys,
        "place",
        "trial_id",
        "val_score",
        "n_trials",
        "int(category_place) AS category_place",
    )


def level_effects(levels: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate score statistics per (``choice``, ``amount``) level, numbered in sort order with nulls last."""
    effects = levels.groupBy(*keys, "choice", "amount").agg(
        F.expr("count(*) AS n_trials"),
        F.expr("avg(val_score) AS mean_score"),
        F.expr(
            "if(min(val_score) = max(val_score), 0, stddev_pop(val_score)) AS sd_score"
        ),
        F.expr("max(val_score) AS max_score"),
        F.expr("avg(iterations) AS mean_iterations"),
    )
    order_by = ["choice IS NULL", "choice", "amount IS NULL", "amount"]
    numbered = Ordered.by_range(effects, keys, order_by).numbered("place")
    return numbered.selectExpr(
        *keys, "int(place) AS place", *effects.columns[len(keys) :]
    )


def mean_scores(
    trials: DataFrame, keys: Sequence[str], score_col: str = "val_score"
) -> DataFrame:
    """Return the number of scored trials and their mean score per group."""
    return trials.groupBy(*keys).agg(
        F.count(score_col).alias("n_trials"), F.avg(score_col).alias("mean_score")
    )


def pivot_scores(
    scores: DataFrame, row_keys: Sequence[str], pivot_col: str
) -> DataFrame:
    """Pivot ``mean_scores`` to one column per distinct value, limited by ``spark.sql.pivotMaxValues``."""
    pivoted = scores.groupBy(*row_keys).pivot(pivot_col).agg(F.first("mean_score"))
    return pivoted.toDF(
        *row_keys,
        *(
            f"{pivot_col}_{value}".replace(".", "_")
            for value in pivoted.columns[len(row_keys) :]
        ),
    )


def box_statistics(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact quartiles, whiskers at the most extreme ``value`` within 1.5 IQR, and the outlier count."""
    quartiles = grouped_quartiles(df, keys)
    is_inlier = "value BETWEEN q1 - (1.5D * (q3 - q1) + 1e-9D) AND q3 + (1.5D * (q3 - q1) + 1e-9D)"
    return (
        skew_join(df, quartiles, keys)
        .groupBy(*quartiles.columns)
        .agg(
            F.expr(f"least(q1, min(if({is_inlier}, value, NULL))) AS whisker_low"),
            F.expr(f"greatest(q3, max(if({is_inlier}, value, NULL))) AS whisker_high"),
            F.expr(f"count_if(NOT ({is_inlier})) AS outliers"),
        )
    )


def min_max_scale_axes(
    df: DataFrame, keys: Sequence[str], axes: dict[str, str]
) -> DataFrame:
    """Add each SQL expression in ``axes``, min-max scaled to [0, 1] per group, or 0 if it is constant.

    Intended for small groups, such as top-N results.
    """

    def min_max_scale_sql(expr: str) -> str:
        min_sql, max_sql = (
            f"{agg}(double({expr})) {over(keys)}" for agg in ("min", "max")
        )
        return f"coalesce(try_divide(double({expr}) - {min_sql}, {max_sql} - {min_sql}), 0)"

    return df.selectExpr(
        "*",
        *(
            f"{min_max_scale_sql(expr)} AS {quoted(name)}"
            for name, expr in axes.items()
        ),
    )
