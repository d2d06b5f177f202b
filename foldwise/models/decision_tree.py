"""Classification trees trained on class counts per pattern.

Each split tests one attribute for equality with a value greater than 1.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from foldwise.functions.expressions import text
from foldwise.models.pattern_search import ClassifierFamily, FitResult
from foldwise.operators.ordering import top_per_group
from foldwise.roles import CategoricalDomain

# Impurity decreases within this tolerance are treated as ties.
TIE_TOLERANCE = 1e-12

NODE_SCHEMA = "path string, feature string, count_0 bigint, count_1 bigint, impurity double, decrease double"


class TreeSetting(NamedTuple):
    """Tree hyperparameters: ``gini`` or ``entropy``, an optional depth limit, and minimum samples per leaf and split."""

    criterion: str = "gini"
    max_depth: int | None = None
    min_leaf: int = 1
    min_split: int = 2


def impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    class_probs = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    if criterion == "gini":
        return 1 - (class_probs**2).sum(axis=-1)
    return np.abs(
        (class_probs * np.log2(np.where(class_probs > 0, class_probs, 1))).sum(axis=-1)
    )


def _find_best_split(
    indicators: np.ndarray, counts: np.ndarray, setting: TreeSetting
) -> tuple[int | None, float]:
    """Return the feature index and impurity decrease of the best valid split, or ``(None, 0.0)`` if there is none."""
    node_counts = counts.sum(axis=0)
    match_counts = indicators.T @ counts
    child_counts = np.array([match_counts, node_counts - match_counts])
    child_sizes = child_counts.sum(axis=-1)
    is_valid = child_sizes.min(axis=0) >= setting.min_leaf
    if not is_valid.any():
        return None, 0.0
    child_impurity = (child_sizes * impurity(child_counts, setting.criterion)).sum(
        axis=0
    ) / node_counts.sum()
    gains = impurity(node_counts, setting.criterion) - child_impurity
    best_idx = int(
        np.argmax(is_valid & (gains >= gains[is_valid].max() - TIE_TOLERANCE))
    )
    return best_idx, gains[best_idx] if gains[best_idx] > 1e-15 else 0.0


def _grow(
    indicators: np.ndarray,
    feature_names: Sequence[str],
    counts: np.ndarray,
    setting: TreeSetting,
) -> FitResult:
    scores, nodes = np.zeros(len(counts)), []
    stack = [("r", np.arange(len(counts)))]
    while stack:
        path, rows = stack.pop()
        node_counts = counts[rows].sum(axis=0)
        can_split = (
            node_counts.all()
            and node_counts.sum() >= setting.min_split
            and len(path) - 1 != setting.max_depth
        )
        feature_idx, gain = (
            _find_best_split(indicators[rows], counts[rows], setting)
            if can_split
            else (None, 0.0)
        )
        feature = None if feature_idx is None else feature_names[feature_idx]
        nodes.append(
            (
                path,
                feature,
                *node_counts,
                float(impurity(node_counts, setting.criterion)),
                gain,
            )
        )
        if feature_idx is None:
            scores[rows] = node_counts[1] / node_counts.sum()
        else:
            matches = indicators[rows, feature_idx] > 0
            stack += [(path + "n", rows[~matches]), (path + "y", rows[matches])]
    num_leaves = (len(nodes) + 1) // 2
    return FitResult(scores, num_leaves, (nodes,))


def fit_trees(
    domain: CategoricalDomain, counts: np.ndarray, settings: Sequence[TreeSetting]
) -> list[FitResult]:
    """Fit one tree per setting.

    An impure node uses its best valid split even if the gain is zero. Ties go to the first feature.
    """
    indicators = domain.indicators(drop_first=True)
    feature_names = domain.indicator_names(drop_first=True)
    return [_grow(indicators, feature_names, counts, setting) for setting in settings]


DECISION_TREE = ClassifierFamily(
    fit_trees,
    setting_schema="criterion string, max_depth int, min_leaf int, min_split int",
    size_name="leaves",
    detail_schema=f"nodes array<struct<{NODE_SCHEMA}>>",
)


def tree_nodes(fits: DataFrame) -> DataFrame:
    """Return one row per problem and node.

    ``path`` is ``r`` for the root, followed by ``y`` (condition met) or ``n`` (not met) for each split.
    """
    nodes = fits.selectExpr("problem", "inline(details.nodes)")
    return nodes.selectExpr(
        "*", "length(path) - 1 AS depth", "int(count_1 > count_0) AS predicted"
    )


def important_features(
    fits: DataFrame, domain: CategoricalDomain, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` features per problem, ranked by normalised, sample-weighted impurity decrease."""

    def total_gain_sql(nodes_sql: str) -> str:
        return f"aggregate({nodes_sql}, 0D, (total, node) -> total + (node.count_0 + node.count_1) * node.decrease)"

    feature_literals = ", ".join(map(text, domain.indicator_names(drop_first=True)))
    feature_nodes_sql = "filter(details.nodes, node -> node.feature = feature)"
    importance_sql = f"try_divide({total_gain_sql(feature_nodes_sql)}, {total_gain_sql('details.nodes')})"
    importances = fits.selectExpr(
        "*", f"explode(array({feature_literals})) AS feature"
    ).selectExpr("problem", "feature", f"coalesce({importance_sql}, 0) AS importance")
    ranked = top_per_group(
        importances, ["problem"], ["round(importance, 9) DESC", "feature"], top_n
    )
    return ranked.select("problem", "place", "feature", "importance")
