"""k-NN and radius neighbour classifiers for categorical attributes, computed per pattern instead of per sample.

Samples have a ``case_id``, a ``pattern`` and a binary ``label``, and are grouped by ``keys``. The metric is the
normalised Hamming distance between one-hot encodings, with ties broken by the smaller id. Euclidean, Manhattan
and Minkowski distances on these encodings are monotonic in the Hamming distance, so they select the same
neighbours. No pairwise join of samples is needed.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwise.functions.arrays import to_vector
from foldwise.functions.expressions import number, numbers
from foldwise.operators.joins import skew_join, broadcast_if_small
from foldwise.operators.ordering import top_per_group
from foldwise.operators.patterns import require_small_domain
from foldwise.roles import CategoricalDomain

VALIDITY_NEIGHBOURS = 3

# Added to the distance in validity weighting to avoid division by zero.
DISTANCE_FLOOR = 0.00001

# Vote totals that differ by no more than this are tied.
TIE_TOLERANCE = 1e-9


def hamming_distance_sql(mismatches: str, domain: CategoricalDomain) -> str:
    """Return SQL for the normalised Hamming distance. Each mismatched attribute flips two one-hot indicators."""
    return f"(2D * {mismatches} / {sum(domain.sizes)})"


def _mismatch_matrix(domain: CategoricalDomain) -> np.ndarray:
    """Return the number of mismatched attributes for every pair of patterns."""
    return sum((codes[:, None] != codes).astype(np.uint8) for codes in domain.codes().T)


def _apply_per_group(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each group and prepend the key columns. Group sizes must be bounded by the domain."""

    def apply_with_keys(table):
        result_columns = func(table)
        key_indices = np.zeros(len(result_columns["pattern"]), dtype=int)
        return pa.table(
            {key: table[key].take(key_indices) for key in keys} | result_columns
        )

    fields = [*df.select(*keys).schema, *StructType.fromDDL(schema)]
    return df.groupBy(*keys).applyInArrow(apply_with_keys, StructType(fields))


def _validity(neighbour_indices: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the fraction of each sample's nearest neighbours that share its label, ignoring self-matches."""
    not_self = neighbour_indices != np.arange(len(labels))[:, None]
    nearest_mask = not_self & (not_self.cumsum(axis=1) <= VALIDITY_NEIGHBOURS)
    return (nearest_mask & (labels[neighbour_indices] == labels[:, None])).sum(
        axis=1
    ) / VALIDITY_NEIGHBOURS


def nearest_cases(
    samples: DataFrame, keys: Sequence[str], domain: CategoricalDomain, k: int
) -> DataFrame:
    """Return each group's ``k`` nearest samples for every pattern in the domain, with a 1-based rank in ``place``.

    Rows include ``neighbour_id``, ``neighbour_label``, ``distance`` and ``validity``. Only the few smallest
    ids of each pattern can be selected as neighbours, so the domain bounds the input size of each task.
    """
    require_small_domain(domain)
    num_candidates = max(k, VALIDITY_NEIGHBOURS + 1)

    def rank_neighbours(table: pa.Table) -> dict:
        table, mismatch_matrix = table.sort_by("case_id"), _mismatch_matrix(domain)
        ids, patterns, labels = (
            to_vector(table, name) for name in ("case_id", "pattern", "label")
        )
        nearest = np.array(
            [
                row[patterns].argsort(kind="stable")[:num_candidates].copy()
                for row in mismatch_matrix
            ]
        )
        top_k_indices = nearest[:, :k].ravel()
        pattern, rank = np.indices(nearest[:, :k].shape, dtype=np.int32).reshape(2, -1)
        return {
            "pattern": pattern,
            "place": rank + 1,
            "neighbour_id": ids[top_k_indices],
            "neighbour_label": labels[top_k_indices],
            "mismatches": mismatch_matrix[pattern, patterns[top_k_indices]].astype(
                np.int32
            ),
            "validity": _validity(nearest[patterns], labels)[top_k_indices],
        }

    projected = samples.select(*keys, "pattern", "case_id", "label")
    candidates = top_per_group(
        projected, [*keys, "pattern"], ["case_id"], num_candidates
    )
    schema = "pattern int, place int, neighbour_id bigint, neighbour_label int, mismatches int, validity double"
    return _apply_per_group(candidates, keys, rank_neighbours, schema).selectExpr(
        "*", f"{hamming_distance_sql('mismatches', domain)} AS distance"
    )


def with_validity(
    samples: DataFrame, keys: Sequence[str], domain: CategoricalDomain
) -> DataFrame:
    """Add the count (``agreeing``) and fraction (``validity``) of the three nearest neighbours with the same label.

    Neighbours are looked up by pattern. If a sample is in its own pattern's top three, the fourth replaces it.
    """
    rank_condition = f"place <= {VALIDITY_NEIGHBOURS}"
    neighbour_counts = (
        nearest_cases(samples, keys, domain, VALIDITY_NEIGHBOURS + 1)
        .groupBy(*keys, "pattern")
        .agg(
            F.expr(
                f"collect_list(if({rank_condition}, neighbour_id, NULL)) AS first_ids"
            ),
            F.expr(
                f"array(count_if({rank_condition} AND neighbour_label = 0), count_if({rank_condition} AND neighbour_label = 1)) AS first"
            ),
            F.expr(
                "array(count_if(neighbour_label = 0), count_if(neighbour_label = 1)) AS with_fourth"
            ),
        )
    )
    agreeing_sql = "int(if(array_contains(first_ids, case_id), with_fourth[label] - 1, first[label])) AS agreeing"
    with_agreement = skew_join(
        samples, broadcast_if_small(neighbour_counts), [*keys, "pattern"]
    ).selectExpr(*samples.columns, agreeing_sql)
    return with_agreement.selectExpr(
        "*", f"agreeing / {VALIDITY_NEIGHBOURS} AS validity"
    )


def neighbour_votes(
    neighbours: DataFrame, keys: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Compute ``vote_0``, ``vote_1``, ``score`` and ``predicted`` per group, pattern, ``k`` and ``weighting``.

    ``uniform`` weights neighbours equally. ``distance`` weights by 1/d, or counts only exact matches if any exist.
    ``validity`` weights by validity/d. Ties resolve to label 0, or to the nearest neighbour's label for ``validity``.
    """
    weights = {
        "uniform": "1D",
        "touching": "double(distance = 0)",
        "inverse": "try_divide(1D, distance)",
        "validity": f"validity / (distance + {number(DISTANCE_FLOOR)})",
    }
    top_k = neighbours.selectExpr(
        "*", f"explode(array({', '.join(map(str, k_values))})) AS k"
    ).filter("place <= k")
    vote_aggregates = (
        F.expr(f"sum(if(neighbour_label = {label}, {weight}, 0)) AS {name}_{label}")
        for name, weight in weights.items()
        for label in (0, 1)
    )
    totals = top_k.groupBy(*keys, "pattern", "k").agg(
        F.expr("min_by(neighbour_label, place) AS first_label"), *vote_aggregates
    )
    votes = totals.selectExpr(
        *keys,
        "pattern",
        "k",
        """
        stack(3, 'uniform', uniform_0, uniform_1, 0,
                 'distance', if(touching_0 + touching_1 > 0, touching_0, inverse_0),
                             if(touching_0 + touching_1 > 0, touching_1, inverse_1), 0,
                 'validity', validity_0, validity_1, first_label) AS (weighting, vote_0, vote_1, on_tie)""",
    )
    return votes.selectExpr(
        "*",
        "coalesce(try_divide(vote_1, vote_0 + vote_1), 0.5D) AS score",
        f"if(abs(vote_1 - vote_0) <= {number(TIE_TOLERANCE)}, on_tie, int(vote_1 > vote_0)) AS predicted",
    ).drop("on_tie")


def cases_by_mismatches(
    pattern_counts: DataFrame, keys: Sequence[str], domain: CategoricalDomain
) -> DataFrame:
    """Count each group's ``cases`` and ``positives`` by number of ``mismatches`` from every pattern.

    ``pattern_counts`` has ``n`` per group, pattern and label, as returned by ``count_patterns``.
    """
    require_small_domain(domain)
    num_distances = len(domain.sizes) + 1

    def count_by_distance(table: pa.Table) -> dict:
        patterns, labels, n = (
            to_vector(table, name) for name in ("pattern", "label", "n")
        )
        mismatch_matrix = _mismatch_matrix(domain)[:, patterns]
        weights = np.column_stack([n, n * labels])
        sample_counts, positive_counts = np.vstack(
            [
                (mismatch_matrix == num_mismatches) @ weights
                for num_mismatches in range(num_distances)
            ]
        ).T
        mismatches, pattern = np.indices(
            (num_distances, domain.patterns), dtype=np.int32
        ).reshape(2, -1)
        return {
            "pattern": pattern,
            "mismatches": mismatches,
            "cases": sample_counts,
            "positives": positive_counts,
        }

    return _apply_per_group(
        pattern_counts,
        keys,
        count_by_distance,
        "pattern int, mismatches int, cases bigint, positives bigint",
    )


def radius_votes(
    mismatch_counts: DataFrame,
    keys: Sequence[str],
    domain: CategoricalDomain,
    radii: Sequence[float],
) -> DataFrame:
    """Compute ``neighbours``, ``positives``, ``score`` and ``predicted`` per group, pattern and ``radius``.

    ``mismatch_counts`` is the output of ``cases_by_mismatches``. If there are no neighbours within the radius,
    the score falls back to the group's positive rate. Ties resolve to label 0.
    """
    within_radius = f"{hamming_distance_sql('mismatches', domain)} <= radius"
    per_radius = mismatch_counts.selectExpr("*", f"explode({numbers(radii)}) AS radius")
    totals = per_radius.groupBy(*keys, "pattern", "radius").agg(
        F.expr(f"sum(if({within_radius}, cases, 0)) AS neighbours"),
        F.expr(f"sum(if({within_radius}, positives, 0)) AS positives"),
        F.expr("sum(positives) / sum(cases) AS overall"),
    )
    scored = totals.selectExpr(
        "*", "coalesce(try_divide(positives, neighbours), overall) AS score"
    ).drop("overall")
    return scored.selectExpr("*", "int(score > 0.5D) AS predicted")
