"""Exact nearest-neighbour joins on numeric vectors, and the regressor and classifier built on them.

Both sides of a join have the columns ``id`` (unique integers) and ``vector`` (finite doubles). Other columns are
passed through to the result, with the prefix ``neighbour_`` if they come from the points. Two are special:

* ``group``, on both sides: a small integer such as a fold. Points in the same group as the query are excluded.
* ``scale``, on the queries: per-query divisors, which must not exceed those of the join.

The space is partitioned into cells. A query's search radius is bounded within its own cell, and only cells within that
radius are then searched. Skewed cells are salted on both sides, so each search holds at most about ``block_rows``
points and as many queries. Result pairs are streamed in chunks rather than held in memory for all queries at once.
An exact join does not depend on the partitioning, so it broadcasts the points instead if their count is small enough.
Cell pruning is ineffective when the vectors span dozens of dimensions; use ``PivotJoin`` for those.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField, StructType

from foldwise.functions.arrays import (
    chunk_slices,
    list_to_matrix,
    to_vector,
    rebatch_by_key,
)
from foldwise.functions.expressions import join_column_names, quoted, schema_fragment
from foldwise.functions.spatial import Cells, PointBlock, Probes
from foldwise.operators.ordering import top_per_group
from foldwise.operators.splits import sample_for_partitioning
from foldwise.runtime import (
    run_concurrently,
    get_parallelism,
    create_small_dataframe,
    stage,
    schema_with_column,
)

log = logging.getLogger(__name__)

# The Minkowski power of each named distance metric.
METRICS = {"euclidean": 2.0, "manhattan": 1.0, "chebyshev": math.inf}

SEARCH_COLUMNS = ("vector", "scale", "group", "radius", "cell", "meeting", "_visitor")

# Limits on the sample that determines cell boundaries: minimum points per cell and maximum values in total.
SAMPLES_PER_CELL = 16
MAX_SAMPLE_VALUES = 2**25

# When the sample limit caps the number of cells, blocks grow instead, up to this many values.
MAX_BLOCK_VALUES = 2**25

# Any k points give an upper bound on a query's radius, so the initial search in its own cell can be approximate.
INITIAL_RADIUS_FACTOR = 0.25


def as_vectors(
    frame: DataFrame, id_column: str, inputs: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Select the ``id`` and ``vector`` columns that the join expects, plus any extra SQL expressions."""
    return frame.selectExpr(
        f"{quoted(id_column)} AS id",
        f"array({join_column_names(inputs)}) AS vector",
        *extra_exprs,
    )


def _search_cogroups(
    queries: DataFrame,
    points: DataFrame,
    num_cogroups: int,
    search: Callable,
    schema: StructType,
) -> DataFrame:
    """Cogroup queries and points by the ``meeting`` key and apply ``search`` to each cogroup that has queries.

    Cogroups are assigned to tasks round-robin because they are CPU-bound, so size in bytes does not reflect their cost.
    """
    num_tasks = max(1, min(num_cogroups, 4 * get_parallelism(queries.sparkSession)))
    query_columns, point_columns = (
        side.drop("meeting").columns for side in (queries, points)
    )

    def search_partition(batches):
        for rows in (
            table[run]
            for table, runs in rebatch_by_key(batches, ["meeting"])
            for run in runs
        ):
            if num_queries := np.count_nonzero(to_vector(rows, "_visitor")):
                for result in search(
                    rows[:num_queries].select(query_columns),
                    rows[num_queries:].select(point_columns),
                ):
                    yield from result.to_batches()

    combined = queries.withColumn("_visitor", F.lit(True))
    combined = combined.unionByName(
        points.withColumn("_visitor", F.lit(False)), allowMissingColumns=True
    )
    partitioned = combined.repartitionById(
        num_tasks, F.expr(f"int(meeting % {num_tasks})")
    )
    return partitioned.sortWithinPartitions("meeting", F.desc("_visitor")).mapInArrow(
        search_partition, schema
    )


def _take_passthrough_columns(
    side: pa.Table, rows: np.ndarray
) -> dict[str, pa.ChunkedArray]:
    return {
        name: side[name].take(rows)
        for name in side.column_names
        if name not in SEARCH_COLUMNS
    }


@dataclass(frozen=True)
class NeighbourJoin:
    """Join each query to its ``k`` nearest points after dividing each input by ``scale``. Ties go to the smaller id.

    ``metric`` is a name from ``METRICS`` or any Minkowski power of at least 1. A ``reach`` below 1 makes the
    search approximate: the last neighbour returned is at most ``1 / reach`` times as far as the true one.
    """

    k: int
    scale: Sequence[float]
    metric: str | float = "euclidean"
    reach: float = 1.0
    broadcast_bytes: int = 8 << 20
    block_rows: int = 1 << 17

    def between(
        self, queries: DataFrame, points: DataFrame, distinct_points: bool = False
    ) -> DataFrame:
        """Return one row per query ``id`` and 1-based rank ``place``, with ``neighbour_id`` and ``distance``.

        Set ``distinct_points`` if the points are known to be unique, to skip the shuffle that drops excess duplicates.
        """
        if not distinct_points:
            dedup_keys = [
                name for name in ("vector", "group") if name in points.columns
            ]
            points = top_per_group(points, dedup_keys, ["id"], self.k).drop("place")
        return self._join(queries, points)

    def within(self, rows: DataFrame) -> DataFrame:
        """Self-join a table as ``between`` would, excluding each row from its own neighbours."""
        rows = rows.withColumn("group", F.col("id"))
        return self._join(
            rows,
            top_per_group(rows.drop("scale"), ["vector"], ["id"], self.k + 1).drop(
                "place"
            ),
        )

    def nearest(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """Run the join in memory within one task. The points' passthrough columns must already be prefixed."""
        return pa.concat_tables(self._pairs(queries, *self._index(points)))

    def _join(self, queries: DataFrame, points: DataFrame) -> DataFrame:
        """Choose and run a join strategy. ``points`` has only as many duplicates of a vector as a query can use."""
        prefixed_names = {
            name: f"neighbour_{name}"
            for name in points.columns
            if name not in SEARCH_COLUMNS
        }
        points = stage(points.withColumnsRenamed(prefixed_names))
        num_points = points.count()
        query_fields, point_fields = (
            side.drop(*SEARCH_COLUMNS).schema.fields for side in (queries, points)
        )
        schema = self._schema(query_fields, point_fields)
        is_fixed_width = all(
            isinstance(field.dataType, NumericType) for field in point_fields
        )
        if not num_points:
            return queries.sparkSession.createDataFrame([], schema)
        if (
            self.reach == 1
            and is_fixed_width
            and 8 * num_points * (len(self.scale) + len(point_fields))
            <= self.broadcast_bytes
        ):
            return self._broadcast_join(queries, points.toArrow(), schema)
        points_per_cell = (
            num_points * SAMPLES_PER_CELL * len(self.scale) // MAX_SAMPLE_VALUES
        )
        block_rows = max(
            self.block_rows,
            min(2 * points_per_cell, MAX_BLOCK_VALUES // len(self.scale)),
        )
        return replace(self, block_rows=block_rows)._cell_join(
            queries, points, num_points, schema
        )

    def _broadcast_join(
        self, queries: DataFrame, points: pa.Table, schema: StructType
    ) -> DataFrame:
        log.info("Broadcasting %d points", len(points))
        broadcast_points = queries.sparkSession.sparkContext.broadcast(points)

        def search_partition(batches):
            index = None
            for batch in filter(len, batches):
                index = index or self._index(broadcast_points.value)
                for result in self._pairs(pa.table(batch), *index):
                    yield from result.to_batches()

        return queries.repartition(
            get_parallelism(queries.sparkSession), "id"
        ).mapInArrow(search_partition, schema)

    def _cell_join(
        self, queries: DataFrame, points: DataFrame, num_points: int, schema: StructType
    ) -> DataFrame:
        cells = self._cut_space(points, num_points)
        queries_with_cell, points_with_cell = run_concurrently(
            queries.sparkSession,
            lambda: self._locate(queries, cells),
            lambda: self._locate(points, cells),
        )
        replicated_queries = self._visits(queries_with_cell, points_with_cell, cells)

        def search_cell(cell_queries, cell_points):
            return (
                self._pairs(cell_queries, *self._index(cell_points))
                if len(cell_points)
                else ()
            )

        return self._closest(
            self._meet(
                replicated_queries,
                points_with_cell,
                search_cell,
                schema,
                every_point=True,
            )
        )

    def _schema(
        self, query_fields: list[StructField], point_fields: list[StructField]
    ) -> StructType:
        return (
            StructType([*query_fields, *point_fields])
            .add("distance", "double")
            .add("place", "integer")
        )

    def _closest(self, candidates: DataFrame) -> DataFrame:
        return top_per_group(
            candidates.drop("place"), ["id"], ["distance", "neighbour_id"], self.k
        )

    def _visits(self, queries: DataFrame, points: DataFrame, cells: Cells) -> DataFrame:
        """Compute each query's search ``radius`` and replicate the query to every ``cell`` within it.

        Both steps share one task function because Spark starts a Python process for each chained function.
        """

        def bound_and_replicate(cell_queries, cell_points):
            return self._travel([self._with_radius(cell_queries, cell_points)], cells)

        schema = schema_with_column(queries.drop("cell"), "radius", "double").add(
            "cell", "long"
        )
        return stage(
            self._meet(queries, points, bound_and_replicate, schema, every_point=False)
        )

    def _with_radius(self, queries: pa.Table, points: pa.Table) -> pa.Table:
        """Add a ``radius`` column with an upper bound on each query's distance to its k-th nearest point."""
        radius = np.full(len(queries), np.inf)
        if len(points):
            _, block = self._index(points)
            for matches in block.nearest_in_chunks(
                self._probes(queries), self.k, INITIAL_RADIUS_FACTOR
            ):
                kth_matches = matches.filter(matches.rank == self.k - 1)
                radius[kth_matches.probe] = kth_matches.distance
        return queries.append_column("radius", pa.array(radius))

    def _travel(
        self, query_tables: Iterable[pa.Table], cells: Cells
    ) -> Iterator[pa.Table]:
        """Yield tables with one row per query and ``cell`` within its radius."""
        for batch in (
            table[rows]
            for table in query_tables
            for rows in chunk_slices(len(table), 1024)
        ):
            probes = self._probes(batch)
            rows, cell_ids = cells.within(probes.vectors, probes.radius * self.reach)
            for chunk in chunk_slices(len(rows), 1 << 14):
                yield batch.take(rows[chunk]).append_column(
                    "cell", pa.array(cell_ids[chunk])
                )

    def _cut_space(self, points: DataFrame, num_points: int) -> Cells:
        num_cells = max(math.ceil(2 * num_points / self.block_rows), 32)
        sample_size = min(
            SAMPLES_PER_CELL * max(num_cells, 512), MAX_SAMPLE_VALUES // len(self.scale)
        )
        sample = sample_for_partitioning(
            points.select("neighbour_id", "vector"),
            "neighbour_id",
            sample_size,
            num_points,
        ).toArrow()
        capacity = max(
            math.ceil(len(sample) / num_cells), min(SAMPLES_PER_CELL, self.block_rows)
        )
        return Cells(
            self._vectors(sample), np.asarray(self.scale), self._power, capacity
        )

    def _locate(self, rows: DataFrame, cells: Cells) -> DataFrame:
        def assign_cells(batches):
            return (
                batch.append_column("cell", pa.array(cells.home(self._vectors(batch))))
                for batch in batches
            )

        return stage(
            rows.mapInArrow(assign_cells, schema_with_column(rows, "cell", "long"))
        )

    def _meet(
        self,
        queries: DataFrame,
        points: DataFrame,
        search: Callable,
        schema: StructType,
        every_point: bool,
    ) -> DataFrame:
        """Search by cell, salting skewed cells into buckets and pairing each query bucket with each point bucket.

        Each bucket pair is a cogroup keyed by ``meeting``. Without ``every_point``, only the first point bucket is used.
        """
        plan_df, num_cogroups = self._plan_meetings(queries, points, every_point)
        query_salt = "pmod(xxhash64(id), query_parts)"
        point_salt = "pmod(xxhash64(neighbour_id), point_parts)"
        salted_queries = queries.join(plan_df, "cell").selectExpr(
            "*",
            f"{query_salt} AS query_part",
            "explode(sequence(0L, met_parts - 1)) AS point_part",
        )
        salted_points = (
            points.join(plan_df, "cell")
            .filter(f"{point_salt} < met_parts")
            .selectExpr(
                "*",
                "explode(sequence(0L, query_parts - 1)) AS query_part",
                f"{point_salt} AS point_part",
            )
        )

        def add_cogroup_key(side: DataFrame, original: DataFrame) -> DataFrame:
            key_expr = (
                "int(first_meeting + query_part * met_parts + point_part) AS meeting"
            )
            return side.selectExpr(
                *map(quoted, original.drop("cell").columns), key_expr
            )

        return _search_cogroups(
            add_cogroup_key(salted_queries, queries),
            add_cogroup_key(salted_points, points),
            num_cogroups,
            search,
            schema,
        )

    def _plan_meetings(
        self, queries: DataFrame, points: DataFrame, every_point: bool
    ) -> tuple[DataFrame, int]:
        """Return the bucket counts of each queried cell, most expensive first, and the total number of cogroups.

        Collecting the per-cell counts is safe because the sample size bounds the number of cells.
        """
        combined = queries.selectExpr("cell", "true AS visitor").union(
            points.selectExpr("cell", "false")
        )
        cell_counts = (
            combined.groupBy("cell")
            .agg(F.expr("count_if(visitor)"), F.expr("count_if(NOT visitor)"))
            .collect()
        )
        rows, num_cogroups = [], 0
        for cell_id, num_queries, num_points in sorted(
            cell_counts, key=lambda row: -row[1] * row[2]
        ):
            if num_queries:
                query_buckets, point_buckets = (
                    count // self.block_rows + 1 for count in (num_queries, num_points)
                )
                searched_buckets = point_buckets if every_point else 1
                rows.append(
                    (
                        cell_id,
                        query_buckets,
                        point_buckets,
                        searched_buckets,
                        num_cogroups,
                    )
                )
                num_cogroups += query_buckets * searched_buckets
        log.info("Searching %d cells in %d tasks", len(rows), num_cogroups)
        schema = schema_fragment(
            ["cell", "query_parts", "point_parts", "met_parts", "first_meeting"],
            "bigint",
        )
        return (
            F.broadcast(create_small_dataframe(queries.sparkSession, rows, schema)),
            num_cogroups,
        )

    @property
    def _power(self) -> float:
        return (
            METRICS[self.metric] if isinstance(self.metric, str) else float(self.metric)
        )

    def _vectors(self, rows: pa.Table, column: str = "vector") -> np.ndarray:
        return list_to_matrix(rows, column, len(self.scale))

    def _index(self, points: pa.Table) -> tuple[pa.Table, PointBlock]:
        points = points.sort_by("neighbour_id")
        groups = to_vector(points, "group") if "group" in points.column_names else None
        return points, PointBlock(
            self._vectors(points), np.asarray(self.scale), self._power, groups
        )

    def _probes(self, queries: pa.Table) -> Probes:
        vectors = self._vectors(queries)
        columns = queries.column_names
        return Probes(
            vectors,
            (
                self._vectors(queries, "scale")
                if "scale" in columns
                else np.broadcast_to(self.scale, vectors.shape)
            ),
            (
                to_vector(queries, "radius")
                if "radius" in columns
                else np.full(len(vectors), np.inf)
            ),
            to_vector(queries, "group") if "group" in columns else None,
        )

    def _pairs(
        self, queries: pa.Table, points: pa.Table, block: PointBlock
    ) -> Iterator[pa.Table]:
        for query_idx, point_idx, distance, rank in block.nearest_in_chunks(
            self._probes(queries), self.k, self.reach
        ):
            match_columns = {"distance": distance, "place": (rank + 1).astype(np.int32)}
            yield pa.table(
                _take_passthrough_columns(queries, query_idx)
                | _take_passthrough_columns(points, point_idx)
                | match_columns
            )


class NeighbourLists(NeighbourJoin):
    """A nearest-neighbour join for large k, where one row per pair would be far larger than both input tables.

    Each query gets one row per search that matched it, with ``distance`` and the point columns as arrays.
    Its neighbours are the first k entries across all these rows, ordered by distance and then by id.
    """

    def _schema(
        self, query_fields: list[StructField], point_fields: list[StructField]
    ) -> StructType:
        list_fields = [*point_fields, *StructType().add("distance", "double")]
        return StructType(
            [
                *query_fields,
                *(
                    StructField(field.name, ArrayType(field.dataType))
                    for field in list_fields
                ),
            ]
        )

    def _closest(self, candidates: DataFrame) -> DataFrame:
        return candidates

    def _pairs(
        self, queries: pa.Table, points: pa.Table, block: PointBlock
    ) -> Iterator[pa.Table]:
        for query_idx, point_idx, distance, rank in block.nearest_in_chunks(
            self._probes(queries), self.k, self.reach
        ):
            offsets = np.append(np.flatnonzero(rank == 0), len(rank)).astype(np.int32)
            matches = pa.table(
                _take_passthrough_columns(points, point_idx) | {"distance": distance}
            )
            list_columns = (
                pa.ListArray.from_arrays(offsets, column.combine_chunks())
                for column in matches.columns
            )
            yield pa.table(
                _take_passthrough_columns(queries, query_idx[rank == 0])
                | dict(zip(matches.column_names, list_columns))
            )


def neighbour_mean(target: str, weighting: str) -> str:
    """Build the SQL aggregate for the ``uniform`` or inverse-``distance`` weighted mean of the neighbours' target.

    With distance weighting, any neighbours at distance 0 share all the weight.
    """
    column = quoted(f"neighbour_{target}")
    weighted_mean = (
        f"sum(try_divide({column}, distance)) / sum(try_divide(1D, distance))"
    )
    exact_match_mean = f"avg(if(distance = 0, {column}, NULL))"
    return {
        "uniform": f"avg({column})",
        "distance": f"coalesce({exact_match_mean}, {weighted_mean})",
    }[weighting]


def regress(
    pairs: DataFrame,
    keys: Sequence[str],
    outputs: dict[str, str],
    weighting: str = "distance",
) -> DataFrame:
    """Average each target over each query's neighbours. ``outputs`` maps targets to output column names."""
    means = (
        F.expr(f"{neighbour_mean(target, weighting)} AS {quoted(name)}")
        for target, name in outputs.items()
    )
    return pairs.groupBy(*keys).agg(*means)


def classify(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each query's most frequent ``neighbour_label`` (smallest on ties), its vote share and the nearest id."""
    votes = pairs.groupBy(*keys, "neighbour_label").agg(
        F.expr("count(*) AS votes"),
        F.expr("max(if(place = 1, neighbour_id, NULL)) AS nearest_id"),
    )
    return votes.groupBy(*keys).agg(
        F.expr("min_by(neighbour_label, struct(-votes, neighbour_label)) AS predicted"),
        F.expr("max(votes) / sum(votes) AS vote_share"),
        F.expr("max(nearest_id) AS nearest_id"),
    )
