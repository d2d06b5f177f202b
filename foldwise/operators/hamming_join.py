"""Exact nearest neighbours under Hamming distance, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Attributes are assigned round-robin to *parts*. Two patterns that differ in at most r attributes differ in at most r
parts, so joining on every combination of all but r parts finds them. A query is resolved once it has k points within
radius r. Unresolved queries are retried on an index with shorter parts, which has a larger radius and larger buckets.
Denser data needs fewer retries.

Only observed patterns are enumerated, so the domain can be any size. Rows with identical codes are deduplicated into
one pattern, which keeps only the k smallest ids.
"""

import itertools
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import chunk_slices
from foldwise.functions.expressions import quoted
from foldwise.operators.joins import broadcast_or_salted_join
from foldwise.operators.ordering import top_per_group
from foldwise.operators.tiles import PAIRS_AT_ONCE, search_tiles
from foldwise.roles import require_columns
from foldwise.runtime import get_broadcast_threshold, stage

log = logging.getLogger(__name__)


class MultiIndex(NamedTuple):
    """One hash table per combination of ``agreeing`` out of ``parts``. Attribute a belongs to part ``a % parts``."""

    parts: int
    agreeing: int

    @property
    def reach(self) -> int:
        """The search radius: patterns within this Hamming distance are guaranteed to share a bucket."""
        return self.parts - self.agreeing

    def by_bucket(self, patterns: DataFrame, width: int) -> DataFrame:
        tables = itertools.combinations(range(self.parts), self.agreeing)
        keys = (
            ", ".join(
                f"codes[{i}]" for i in range(width) if i % self.parts in key_parts
            )
            for key_parts in tables
        )
        buckets = (f"xxhash64({table_id}, {key})" for table_id, key in enumerate(keys))
        return patterns.selectExpr(
            "*", f"explode(array({', '.join(buckets)})) AS bucket"
        )


def build_multi_indexes(width: int) -> list[MultiIndex]:
    """Return indexes in order of increasing search radius.

    The first are keyed on pairs of parts, as long as that needs few hash tables. The last is keyed on single attributes.
    """
    pair_indexes = (MultiIndex(parts, 2) for parts in (3, 4, 6) if parts <= width)
    single_part_indexes = (
        MultiIndex(6 << step, 1)
        for step in range(width.bit_length())
        if 6 << step < width
    )
    return [*pair_indexes, *single_part_indexes, MultiIndex(width, 1)]


@dataclass(frozen=True)
class HammingJoin:
    """Finds each query's ``k`` nearest points by Hamming distance over ``columns``, breaking ties by smallest id.

    Codes may be numbers or strings, and null is treated as a regular value.
    """

    columns: Sequence[str]
    k: int
    block_rows: int = 1 << 13

    def __post_init__(self):
        if not self.columns or self.k < 1:
            raise ValueError(
                "A Hamming join needs at least one column and one neighbour."
            )

    def between(
        self, queries: DataFrame, points: DataFrame, id_column: str
    ) -> DataFrame:
        """Return one row per query and 1-based rank (``place``), with ``neighbour_id`` and distance (``differing``).

        ``id_column`` must hold unique integers on each side. With fewer than k points, every query matches all of them.
        """
        as_text = "string" in {
            dtype
            for side in (queries, points)
            for name, dtype in side.dtypes
            if name in self.columns
        }
        queries, points = (
            self._coded(side, id_column, as_text) for side in (queries, points)
        )
        patterns = stage(
            top_per_group(points, ["codes"], ["id"], self.k)
            .groupBy("codes")
            .agg(
                F.min("id").alias("id"), F.sort_array(F.collect_list("id")).alias("ids")
            )
        )
        pending = stage(
            queries.groupBy("codes").agg(
                F.min("id").alias("id"), F.count("*").alias("copies")
            )
        )
        resolved, num_pending = [], pending.count()
        for index in build_multi_indexes(len(self.columns)):
            log.info(
                "Searching within %d differences of %d patterns",
                index.reach,
                num_pending,
            )
            is_last = index.reach == len(self.columns) - 1
            nearest = self._nearest(
                pending.drop("copies"), num_pending, patterns, index, is_last
            )
            results = stage(pending.join(nearest, "id", "left"))
            is_resolved = f"{is_last} OR size(nearest) <=> {self.k}"
            resolved.append(results.filter(is_resolved).drop("id"))
            pending = results.filter(f"NOT ({is_resolved})").drop("nearest")
            if not (num_pending := pending.count()):
                break
        joined = broadcast_or_salted_join(
            queries, reduce(DataFrame.union, resolved), ["codes"], "copies", "id"
        )
        return joined.selectExpr("id", "posexplode(nearest) AS (at, found)").selectExpr(
            f"id AS {quoted(id_column)}",
            "at + 1 AS place",
            "found.neighbour_id",
            "found.differing",
        )

    def _coded(self, frame: DataFrame, id_column: str, as_text: bool) -> DataFrame:
        require_columns(frame, [id_column, *self.columns])
        codes = (
            f"string({quoted(name)})" if as_text else quoted(name)
            for name in self.columns
        )
        return frame.selectExpr(
            f"bigint({quoted(id_column)}) AS id", f"array({', '.join(codes)}) AS codes"
        )

    def _nearest(
        self,
        pending: DataFrame,
        num_pending: int,
        patterns: DataFrame,
        index: MultiIndex,
        is_last: bool,
    ) -> DataFrame:
        """Return the ``nearest`` points within the index's search radius, if any, for each pending query ``id``."""
        width = len(self.columns)
        queries = index.by_bucket(pending, width)
        candidates = index.by_bucket(patterns, width)
        if 8 * num_pending * index.parts**index.agreeing <= get_broadcast_threshold(
            pending.sparkSession
        ):
            candidates = candidates.join(
                F.broadcast(queries.select("bucket")), "bucket", "left_semi"
            )
        if is_last:
            # Points that differ in every attribute all tie, so only the k smallest ids overall are needed as a fallback.
            fallback = F.lit(0).cast("bigint")
            queries = queries.unionByName(pending.withColumn("bucket", fallback))
            candidates = candidates.unionByName(
                patterns.orderBy("id").limit(self.k).withColumn("bucket", fallback)
            )

        def search(rows: pa.Table, tiles: list[tuple[slice, slice]]) -> pa.Table:
            query, point, distance = _nearest_in_tiles(
                _compact_codes(rows), tiles, self.k, index.reach + is_last
            )
            return pa.table(
                {
                    "id": rows["id"].take(query),
                    "differing": distance,
                    "ids": rows["ids"].take(point),
                }
            )

        matches = search_tiles(
            queries,
            candidates,
            search,
            "id bigint, differing int, ids array<bigint>",
            self.block_rows,
        )
        ranked = matches.selectExpr(
            "*",
            "dense_rank() OVER (PARTITION BY id ORDER BY differing, ids[0]) AS place",
        )
        neighbours = (
            ranked.filter(f"place <= {self.k}")
            .distinct()
            .withColumn("neighbour_id", F.explode("ids"))
        )
        top_k_expr = f"slice(sort_array(collect_list(struct(differing, neighbour_id))), 1, {self.k}) AS nearest"
        return neighbours.groupBy("id").agg(F.expr(top_k_expr))


def _compact_codes(rows: pa.Table) -> np.ndarray:
    """Dictionary-encode the codes into a matrix with one row per attribute, using the smallest integer dtype."""
    encoded = rows["codes"].combine_chunks().flatten().dictionary_encode("encode")
    indices = encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(encoded.dictionary))
    )
    return np.ascontiguousarray(indices.reshape(len(rows), -1).T)


def _nearest_in_tiles(
    codes: np.ndarray, tiles: list[tuple[slice, slice]], k: int, radius: int
) -> list[np.ndarray]:
    """Return query indices, point indices and distances of each query's k nearest points per tile within ``radius``."""
    matches = []
    distance_dtype = np.min_scalar_type(len(codes))
    for queries, points in tiles:
        query_codes = codes[:, queries, None]
        point_codes = codes[:, None, points]
        for chunk in chunk_slices(
            query_codes.shape[1], PAIRS_AT_ONCE // point_codes.shape[2]
        ):
            distance_matrix = (
                (query_codes[:, chunk] != point_codes)
                .view(np.uint8)
                .sum(axis=0, dtype=distance_dtype)
            )
            within_radius = np.flatnonzero(distance_matrix <= radius)
            query, point = np.divmod(within_radius, point_codes.shape[2])
            distance = distance_matrix.ravel()[within_radius]
            if point_codes.shape[2] > k:
                order = np.lexsort((distance, query))
                top_k = order[np.arange(len(query)) - query.searchsorted(query) < k]
                query = query[top_k]
                point = point[top_k]
                distance = distance[top_k]
            matches.append(
                (
                    query + queries.start + chunk.start,
                    point + points.start,
                    distance.astype(np.int32),
                )
            )
    return [np.concatenate(column) for column in zip(*matches)]
