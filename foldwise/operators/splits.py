"""Deterministic shuffles, hold-out splits and cross-validation folds.

Random assignments are derived from a hash of the seed and row id, so they do not depend on row order,
file layout or cluster size. Ids must be unique.
"""

from collections.abc import Callable, Sequence
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.expressions import digest, number, over, quoted, uniform
from foldwise.operators.joins import skew_join, broadcast_if_small
from foldwise.operators.ordering import SLICE, Ordered
from foldwise.runtime import SEED

FOLDS = 5


def _fraction_count_sql(count: str, fraction: float, upwards: bool) -> str:
    """Return SQL for ``count * fraction`` in exact integer arithmetic, rounded up if ``upwards`` and down otherwise."""
    numerator, denominator = (
        Fraction(str(fraction)).limit_denominator(10**6).as_integer_ratio()
    )
    return f"(({count} * {numerator} + {denominator - 1 if upwards else 0}) div {denominator})"


def _fold_index_sql(position: str, count: str, num_folds: int) -> str:
    """Return SQL mapping a 0-based position to its fold. The first ``count % num_folds`` folds get one extra row."""
    fold_size = f"({count} div {num_folds})"
    remainder = f"({count} % {num_folds})"
    in_larger_fold = f"{position} < {remainder} * ({fold_size} + 1)"
    return f"int(if({in_larger_fold}, {position} div ({fold_size} + 1), ({position} - {remainder}) div {fold_size}))"


def hashed_split(
    frame: DataFrame, id_column: str, test_fraction=0.2, num_folds=FOLDS, seed=SEED
) -> DataFrame:
    """Add ``split`` and ``fold`` by hashing each row's id, without a shuffle. Sizes match only in expectation."""
    split_draw, fold_draw = (
        uniform(digest(salt, seed, id_column)) for salt in ("split", "fold")
    )
    return frame.selectExpr(
        "*",
        f"if({split_draw} < {number(test_fraction)}, 'test', 'development') AS split",
        f"int({num_folds} * {fold_draw}) AS fold",
    )


def shuffle(frame: DataFrame, id_column: str, seed: int = SEED) -> DataFrame:
    """Add each row's 0-based ``position`` in a seeded random order."""
    numbered = Ordered.at_random(frame, [], id_column, "shuffle", seed).numbered(
        "position"
    )
    return numbered.withColumn("position", F.expr("position - 1"))


def consecutive_folds(
    frame: DataFrame, id_column: str, num_folds: int = FOLDS, fold_column: str = "fold"
) -> DataFrame:
    """Assign rows to folds of near-equal size in id order."""
    return _with_folds(
        Ordered.by_range(frame, [], [quoted(id_column)]), num_folds, fold_column
    )


def shuffled_folds(
    frame: DataFrame,
    id_column: str,
    num_folds: int = FOLDS,
    fold_column="fold",
    seed=SEED,
) -> DataFrame:
    """Assign rows to folds of near-equal size in a seeded random order."""
    return _with_folds(
        Ordered.at_random(frame, [], id_column, "fold", seed), num_folds, fold_column
    )


def _with_folds(ordered: Ordered, num_folds: int, fold_column: str) -> DataFrame:
    numbered = ordered.numbered("_number", total="_rows")
    return numbered.withColumn(
        fold_column, F.expr(_fold_index_sql("(_number - 1)", "_rows", num_folds))
    ).drop("_number", "_rows")


class ExactSplit:
    """Hold-out split that selects an exact quota of rows from each stratum, lowest hashes first.

    Row counts per hash range (slice) identify the fully held-out slices, so only the slice containing the cutoff
    is sorted. ``frame`` is read twice. ``with_quota`` adds a ``quota`` column given each stratum's ``size``.
    """

    def __init__(
        self,
        frame: DataFrame,
        id_column: str,
        strata: Sequence[str],
        with_quota: Callable,
        seed: int = SEED,
    ):
        self._order = partial(
            Ordered.at_random, keys=strata, id_column=id_column, salt="split", seed=seed
        )
        self._parts, ordered = [*strata, SLICE], self._order(frame)
        self._position = f"struct({', '.join(ordered.order)})"

        slice_counts = ordered.frame.groupBy(*self._parts).count()
        stratum_sizes = slice_counts.groupBy(*strata).agg(
            F.expr("sum(count) AS size"),
            F.expr(f"collect_list(struct({SLICE}, count AS _rows)) AS slices"),
        )
        remaining_quota_sql = (
            f"quota + _rows - sum(_rows) {over(strata, [SLICE])} AS _wanted"
        )
        per_slice = with_quota(stratum_sizes).selectExpr(
            *map(quoted, strata), "quota", "inline(slices)"
        )
        slices = broadcast_if_small(per_slice.selectExpr("*", remaining_quota_sql))

        is_boundary_slice = "_wanted BETWEEN 1 AND _rows - 1"
        boundary_rows = skew_join(
            ordered.frame, slices.filter(is_boundary_slice), self._parts
        )
        numbered = boundary_rows.selectExpr(
            "*", f"row_number() {over(self._parts, ordered.order)} AS _number"
        )
        cutoffs = numbered.filter("_number = _wanted").select(
            *slices.columns, F.expr(f"{self._position} AS _last")
        )
        self._slices = broadcast_if_small(
            cutoffs.unionByName(
                slices.filter(f"NOT {is_boundary_slice}"), allowMissingColumns=True
            )
        )

    @classmethod
    def overall(
        cls, frame: DataFrame, id_column: str, fraction: float = 0.2, seed: int = SEED
    ) -> "ExactSplit":
        """Create a split that holds out ``ceil(n * fraction)`` rows."""
        quota_sql = f"{_fraction_count_sql('size', fraction, upwards=True)} AS quota"
        return cls(
            frame, id_column, [], lambda sizes: sizes.selectExpr("*", quota_sql), seed
        )

    @classmethod
    def per_stratum(
        cls,
        frame: DataFrame,
        id_column: str,
        strata: Sequence[str],
        fraction=0.2,
        seed=SEED,
    ) -> "ExactSplit":
        """Create a split that holds out ``floor(n * fraction)`` rows from each stratum independently."""
        quota_sql = f"{_fraction_count_sql('size', fraction, upwards=False)} AS quota"
        return cls(
            frame,
            id_column,
            strata,
            lambda sizes: sizes.selectExpr("*", quota_sql),
            seed,
        )

    @classmethod
    def stratified(
        cls,
        frame: DataFrame,
        id_column: str,
        keys: Sequence[str],
        label_column: str,
        fraction: float = 0.2,
        seed: int = SEED,
    ) -> "ExactSplit":
        """Create a split that holds out ``ceil(n * fraction)`` rows per group, allocated to classes by largest remainder."""
        holdout_size = _fraction_count_sql("total", fraction, upwards=True)

        def with_quota(sizes: DataFrame) -> DataFrame:
            totals = sizes.selectExpr("*", f"sum(size) {over(keys)} AS total")
            quota_numerators = totals.selectExpr(
                "*", f"CAST(size AS decimal(17)) * {holdout_size} AS claim"
            )
            unallocated_count = f"{holdout_size} - sum(claim div total) {over(keys)}"
            remainder_rank = f"row_number() {over(keys, ['claim % total DESC', quoted(label_column)])}"
            return quota_numerators.selectExpr(
                "*",
                f"claim div total + int({remainder_rank} <= {unallocated_count}) AS quota",
            )

        return cls(frame, id_column, [*keys, label_column], with_quota, seed)

    def assign(
        self, df: DataFrame, holdout_name: str = "validation", train_name: str = "fit"
    ) -> DataFrame:
        """Add the stratum ``quota`` and ``split`` name. ``df`` may contain the original rows or any copies of them."""
        is_held_out = f"_wanted >= _rows OR {self._position} <= _last"
        with_cutoffs = skew_join(self._order(df).frame, self._slices, self._parts)
        return with_cutoffs.selectExpr(
            *map(quoted, df.columns),
            "quota",
            f"if({is_held_out}, '{holdout_name}', '{train_name}') AS split",
        )


def sample_for_partitioning(
    frame: DataFrame, id_column: str, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample at most ``sample_size`` of ``total_rows`` rows, in a reproducible random order.

    The sample is only used to choose partition boundaries. Model fitting and results always use all rows.
    """
    hash_sql = f"xxhash64({quoted(id_column)}, 'pilot')"
    fraction = (1.2 * sample_size + 100) / max(total_rows, 1)
    candidates = frame.filter(
        f"{hash_sql} / {number(2.0**64)} + 0.5 <= {number(fraction)}"
    )
    return candidates.orderBy(F.expr(hash_sql), quoted(id_column)).limit(sample_size)
