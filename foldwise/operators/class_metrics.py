"""Binary classification metrics, computed for every group defined by ``keys``.

Input rows have a ``label`` (0 or 1) and either a ``predicted`` class (0 or 1) or a finite ``score``. ``weight`` is a
SQL expression for the integer number of samples that a row represents.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.expressions import text
from foldwise.operators.ordering import Ordered

CLASSES = (0, 1)
CONFUSION_CELLS = list(itertools.product(CLASSES, CLASSES))
STAGES = ("train", "validation", "test")

# Rules as (operator, percentage points, verdict), followed by the default verdict. The first matching rule applies.
VALIDATION_BANDS = ((">", 5, "overfit"), ("<", -2, "unusual")), "good"
TREE_GAP_BANDS = (
    (">", 10, "significant"),
    (">", 5, "moderate"),
    ("<", 0, "test_better"),
), "good"
GAP_BANDS = (
    ("<", 2, "excellent"),
    ("<", 5, "good"),
    ("<", 10, "moderate"),
), "significant"
TEST_BANDS = (("=", 100, "perfect"), ("<", 95, "suboptimal")), "good"


def _confusion_counts(scored: DataFrame, keys: Sequence[str], weight: str) -> DataFrame:
    """Return the confusion matrix as one row per group, where ``n01`` counts label 0 predicted as 1, and so on."""
    return scored.groupBy(*keys).agg(
        *(
            F.expr(
                f"sum(if(label = {actual} AND predicted = {predicted}, {weight}, 0)) AS n{actual}{predicted}"
            )
            for actual, predicted in CONFUSION_CELLS
        )
    )


def confusion_counts(
    scored: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Return four rows per group: the count ``n`` for each ``actual`` and ``predicted`` class, including zeros."""
    cells = ", ".join(
        f"{actual}, {predicted}, n{actual}{predicted}"
        for actual, predicted in CONFUSION_CELLS
    )
    return _confusion_counts(scored, keys, weight).selectExpr(
        *keys, f"stack(4, {cells}) AS (actual, predicted, n)"
    )


def class_report(
    scored: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Compute per-class precision, recall and F1, their ``macro`` and ``weighted`` averages, and accuracy.

    Undefined per-class metrics (0/0) are reported as 0.
    """
    metrics = ("precision", "recall", "f1")
    class_exprs = []
    for c in CLASSES:
        tp = f"n{c}{c}"
        support = f"(n{c}0 + n{c}1)"
        predicted_count = f"(n0{c} + n1{c})"
        ratios = (
            (tp, predicted_count),
            (tp, support),
            (f"2 * {tp}", f"{support} + {predicted_count}"),
        )
        class_exprs.append(f"{support} AS support_{c}")
        for name, (numerator, denominator) in zip(metrics, ratios):
            class_exprs.append(
                f"coalesce(try_divide({numerator}, {denominator}), 0) AS {name}_{c}"
            )
    wide = _confusion_counts(scored, keys, weight).selectExpr(
        "*", "n00 + n01 + n10 + n11 AS total", *class_exprs
    )
    entries = [
        *(
            [f"'{c}'", f"support_{c}", *(f"{name}_{c}" for name in metrics)]
            for c in CLASSES
        ),
        ["'macro'", "total", *(f"({name}_0 + {name}_1) / 2" for name in metrics)],
        [
            "'weighted'",
            "total",
            *(
                f"({name}_0 * support_0 + {name}_1 * support_1) / total"
                for name in metrics
            ),
        ],
    ]
    stack_expr = f"stack(4, {', '.join(itertools.chain(*entries))}) AS (entry, support, precision, recall, f1)"
    return wide.selectExpr(*keys, stack_expr, "(n00 + n11) / total AS accuracy")


def _counts_by_threshold(
    scored: DataFrame, keys: Sequence[str], weight: str
) -> Ordered:
    counts = scored.groupBy(*keys, "score").agg(
        F.expr(f"sum(label * {weight}) AS ones"),
        F.expr(f"sum((1 - label) * {weight}) AS zeros"),
    )
    return Ordered.by_range(counts, keys, ["-score"])


_CUMULATIVE_SUMS = {"tp": "ones", "fp": "zeros"}
_TOTALS = {"positives": "ones", "negatives": "zeros"}


def roc_points(scored: DataFrame, keys: Sequence[str], weight: str = "1") -> DataFrame:
    """Compute the exact ROC curve for each group that has both labels, with the origin as ``point`` 0.

    An intermediate point is dropped when the steps before and after it are equal.
    """
    steps = _counts_by_threshold(scored, keys, weight).adjacent("struct(ones, zeros)")
    keep_condition = "(previous IS NULL OR NOT (next <=> struct(ones, zeros)))"
    cumulative = steps.running(
        _CUMULATIVE_SUMS | {"point": f"int({keep_condition})"}, _TOTALS
    ).rows()
    points = cumulative.filter(f"{keep_condition} AND positives > 0 AND negatives > 0")
    origin = "struct(0L AS point, double(NULL) AS threshold, 0L AS tp, 0L AS fp)"
    current = "struct(point, score AS threshold, tp, fp)"
    curve = points.selectExpr(
        *keys,
        *_TOTALS,
        f"inline(if(point = 1, array({origin}, {current}), array({current})))",
    )
    return curve.selectExpr(
        *keys,
        "point",
        "threshold",
        "tp",
        "fp",
        "tp / positives AS tpr",
        "fp / negatives AS fpr",
    )


def roc_summary(scored: DataFrame, keys: Sequence[str], weight: str = "1") -> DataFrame:
    """Compute the exact ``auc`` (ties count as half) and the highest ``threshold`` that maximises tpr - fpr."""
    cumulative = (
        _counts_by_threshold(scored, keys, weight)
        .running(_CUMULATIVE_SUMS, _TOTALS)
        .rows()
    )
    # Compare the numerator of Youden's J (tpr - fpr) to avoid rounding errors.
    youden = "CAST(tp AS decimal(17)) * negatives - CAST(fp AS decimal(17)) * positives"
    summary = cumulative.groupBy(*keys, *_TOTALS).agg(
        F.expr("sum(zeros * (tp - ones / 2D)) AS area"),
        F.expr(f"max(struct({youden} AS lead, score, tp, fp)) AS best"),
    )
    has_both_labels = "positives > 0 AND negatives > 0"
    return summary.selectExpr(
        *keys,
        *_TOTALS,
        f"if({has_both_labels}, area / positives / negatives, NULL) AS auc",
        "if(best.lead > 0, best.score, NULL) AS threshold",
        f"CASE WHEN best.lead > 0 THEN best.tp / positives WHEN {has_both_labels} THEN 0 END AS tpr",
        f"CASE WHEN best.lead > 0 THEN best.fp / negatives WHEN {has_both_labels} THEN 0 END AS fpr",
    )


def _verdict_sql(numerator: str, denominator: str, bands: tuple) -> str:
    """Build a CASE expression that maps ``numerator / denominator`` to a verdict without rounding."""
    rules, default = bands
    cases = " ".join(
        f"WHEN 100 * ({numerator}) {op} {limit} * ({denominator}) THEN {text(name)}"
        for op, limit, name in rules
    )
    return f"CASE WHEN {denominator} = 0 THEN NULL {cases} ELSE {text(default)} END"


def stage_counts(
    scored: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Count samples (``<stage>_n``) and correct predictions (``<stage>_hits``) per group for each ``stage``."""
    return scored.groupBy(*keys).agg(
        *(
            F.expr(
                f"CAST(sum(if(stage = '{stage}' AND {condition}, {weight}, 0)) AS decimal(16)) AS {stage}_{suffix}"
            )
            for stage in STAGES
            for suffix, condition in (("n", "true"), ("hits", "label = predicted"))
        )
    )


def assess_generalisation(
    counts: DataFrame, passthrough_columns: Sequence[str], is_tree: str = "false"
) -> DataFrame:
    """Compute accuracies, generalisation gaps and verdicts from the output of ``stage_counts``.

    Rows matching the SQL predicate ``is_tree`` use ``TREE_GAP_BANDS`` instead of ``GAP_BANDS``.
    """

    def gap_fraction(stage: str) -> tuple[str, str]:
        return (
            f"train_hits * {stage}_n - {stage}_hits * train_n",
            f"train_n * {stage}_n",
        )

    return counts.selectExpr(
        *passthrough_columns,
        *(
            f"try_divide(double({stage}_hits), double({stage}_n)) AS {stage}_accuracy"
            for stage in STAGES
        ),
        *(
            "try_divide(double({}), double({})) AS {}_gap".format(
                *gap_fraction(stage), stage
            )
            for stage in STAGES[1:]
        ),
        f"{_verdict_sql(*gap_fraction('validation'), VALIDATION_BANDS)} AS validation_verdict",
        f"if({is_tree}, {_verdict_sql(*gap_fraction('test'), TREE_GAP_BANDS)}, {_verdict_sql(*gap_fraction('test'), GAP_BANDS)}) AS gap_verdict",
        f"{_verdict_sql('test_hits', 'test_n', TEST_BANDS)} AS test_verdict",
    )
