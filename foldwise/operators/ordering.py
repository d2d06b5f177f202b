"""Skew-tolerant ranks and running totals, which stay parallel even when one group holds most of the rows.

A plain window sorts each group in one task. Here the sort order is first split into *slices* of similar size.
Windows run within each slice, and a summary table with one row per group and slice carries totals across slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.expressions import digest, over, quoted, uniform
from foldwise.operators.joins import skew_join
from foldwise.runtime import SEED, materialise, get_temp_folder, get_parallelism, stage

SLICE = "_slice"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_column="place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1.

    Spark pushes a limit of up to 1,000 below the shuffle, so each task sends at most ``limit`` rows
    per group, however large the group is.
    """
    ranked = df.selectExpr("*", f"row_number() {over(keys, order_by)} AS {rank_column}")
    return ranked.filter(f"{rank_column} <= {limit}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1, "_first").drop("_first")


class _WindowAggregate(NamedTuple):
    """The SQL expressions for a window aggregate that spans slices.

    ``summary`` aggregates one slice of a group, and ``carry`` is a window expression over the group's summaries.
    ``result`` builds the output column from a row's carry value, which is null if the group lies in a single slice.
    """

    summary: str
    carry: str
    result: Callable[[str], str]


@dataclass(frozen=True)
class Ordered:
    """Rows grouped by ``keys`` and ordered ascending by the SQL expressions in ``order``.

    ``frame`` has a ``_slice`` column that is non-decreasing in that order. ``slices`` is the slice count, set only
    if at most two groups extend beyond any slice. That bounds the size of the carry table, which is then broadcast.
    ``dealt`` indicates that the DataFrame is already partitioned by slice.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    slices: int | None = None
    dealt: bool = False

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ordered":
        """Slice by range partitioning, so that only a slice's first and last group can extend beyond it.

        Range boundaries come from sampling, so the slices are checkpointed to keep them stable. If a temp folder is
        active they are staged there instead, so that they are cleaned up with the other temporary tables.
        """
        partitioned = df.repartitionByRange(
            *map(F.expr, [*map(quoted, keys), *order_by])
        )
        partitioned = partitioned.withColumn(SLICE, F.spark_partition_id())
        if get_temp_folder(df.sparkSession):
            sliced = stage(partitioned)
            return cls(
                sliced,
                keys,
                order_by,
                slices=(sliced.agg(F.max(SLICE)).first()[0] or 0) + 1,
            )
        sliced = materialise(partitioned)
        return cls(sliced, keys, order_by, slices=max(sliced.rdd.getNumPartitions(), 1))

    @classmethod
    def unsliced(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> "Ordered":
        """Use a single slice, for when row counts show that every group fits in one task."""
        return cls(df.withColumn(SLICE, F.lit(0)), keys, order_by, slices=1, dealt=True)

    @classmethod
    def at_random(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        id_column: str,
        salt: str,
        seed: int = SEED,
    ) -> "Ordered":
        """Order by a seeded hash of the id. Hashes are uniformly distributed, so their leading bits give the slice."""
        num_slices = max(get_parallelism(df.sparkSession), 64)
        hashed = df.selectExpr("*", f"{digest(salt, seed, id_column)} AS _digest")
        sliced = hashed.selectExpr(
            "*", f"int({uniform('_digest')} * {num_slices}) AS {SLICE}"
        )
        return cls(
            sliced,
            keys,
            ["_digest", quoted(id_column)],
            slices=None if keys else num_slices,
        )

    def rows(self) -> DataFrame:
        return self.frame.drop(SLICE, "_digest")

    def by_slice(self) -> DataFrame:
        """Repartition by slice id to spread slices evenly over tasks, avoiding the collisions of hash partitioning."""
        if self.dealt or not self.slices:
            return self.frame
        return self.frame.repartitionById(
            min(self.slices, get_parallelism(self.frame.sparkSession)), F.col(SLICE)
        )

    def numbered(self, rank_column: str, total: str | None = None) -> DataFrame:
        """Add each row's 1-based number within its group and, optionally, the group size as the column ``total``."""
        return self.running(
            {rank_column: "1L"}, totals={total: "1L"} if total else None
        ).rows()

    def running(
        self,
        values: dict[str, str],
        totals: dict[str, str] | None = None,
        how: str = "sum",
    ) -> "Ordered":
        """Add the running ``sum`` or ``min`` of ``values``, and the same aggregate of ``totals`` over the whole group."""
        combine_template = {"sum": "coalesce({}, 0) + {}", "min": "least({}, {})"}[how]

        def build_running_aggregate(name: str, expr: str) -> _WindowAggregate:
            within_slice = f"{how}({expr}) {self._in_slice('ROWS UNBOUNDED PRECEDING')}"
            preceding_slices = (
                f"{how}({name}) {over(self.keys, [SLICE], PRECEDING_ROWS_FRAME)}"
            )
            return _WindowAggregate(
                f"{how}({expr})",
                preceding_slices,
                lambda carry: combine_template.format(carry, within_slice),
            )

        def build_group_aggregate(name: str, expr: str) -> _WindowAggregate:
            within_slice = f"{how}({expr}) {self._in_slice('ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING')}"
            all_slices = f"{how}({name}) {over(self.keys)}"
            return _WindowAggregate(
                f"{how}({expr})",
                all_slices,
                lambda carry: f"coalesce({carry}, {within_slice})",
            )

        aggregates = {
            name: build_running_aggregate(name, expr) for name, expr in values.items()
        }
        return self._with(
            aggregates
            | {
                name: build_group_aggregate(name, expr)
                for name, expr in (totals or {}).items()
            }
        )

    def adjacent(self, expr: str) -> "Ordered":
        """Add the lag and lead of a non-null ``expr`` as ``previous`` and ``next``, which are null at group boundaries."""

        def build_offset_aggregate(
            name: str, offset_func: str, boundary_func: str
        ) -> _WindowAggregate:
            boundary = f"{boundary_func}({expr}, struct({', '.join(self.order)}))"
            within_slice = f"{offset_func}({expr}) {self._in_slice()}"
            adjacent_slice = f"{offset_func}({name}) {over(self.keys, [SLICE])}"
            return _WindowAggregate(
                boundary,
                adjacent_slice,
                lambda carry: f"coalesce({within_slice}, {carry})",
            )

        return self._with(
            {
                "previous": build_offset_aggregate("previous", "lag", "max_by"),
                "next": build_offset_aggregate("next", "lead", "min_by"),
            }
        )

    def _in_slice(self, window_frame: str = "") -> str:
        return over([*self.keys, SLICE], self.order, window_frame)

    def _with(self, aggregates: dict[str, _WindowAggregate]) -> "Ordered":
        df = self.by_slice()
        is_single_slice = self.slices == 1
        if not is_single_slice:
            df = skew_join(df, self._carries(aggregates), [*self.keys, SLICE], "left")
        result_exprs = (
            f"{aggregate.result('NULL' if is_single_slice else f'_carry.{name}')} AS {name}"
            for name, aggregate in aggregates.items()
        )
        return replace(
            self,
            frame=df.selectExpr(*map(quoted, self.frame.columns), *result_exprs),
            dealt=True,
        )

    def _carries(self, aggregates: dict[str, _WindowAggregate]) -> DataFrame:
        group_columns = [quoted(name) for name in (*self.keys, SLICE)]
        summaries = (
            F.expr(f"{aggregate.summary} AS {name}")
            for name, aggregate in aggregates.items()
        )
        carry_fields = ", ".join(
            f"{aggregate.carry} AS {name}" for name, aggregate in aggregates.items()
        )
        per_slice = (
            self.frame.groupBy(*group_columns)
            .agg(*summaries)
            .selectExpr(
                *group_columns,
                f"struct({carry_fields}) AS _carry",
                f"count(*) {over(self.keys)} AS _slices",
            )
        )
        carry_df = per_slice.filter("_slices > 1")
        return carry_df if self.slices is None else F.broadcast(carry_df)
