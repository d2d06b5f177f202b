"""Maximum inner product search using one vantage-point tree per shard (Yianilos, 1993).

Inner product is not a metric, so each shard's vectors get an extra coordinate that lifts them onto a sphere. There, a
larger product means a smaller Euclidean distance (Bachrach et al., 2014), and the triangle inequality gives a lower
bound on the distance from a query to a subtree. The subtree is pruned if that bound times ``relax`` exceeds the
distance to the query's current worst neighbour. ``relax=1`` is exact; larger values prune more and may miss neighbours.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.functions.arrays import (
    chunk_slices,
    list_to_matrix,
    matrix_to_list,
    to_vector,
)
from foldwise.llm.corpus import deduplicate_by_id
from foldwise.llm.words import sizes_to_bounds, to_list_array
from foldwise.operators.ordering import top_per_group
from foldwise.runtime import get_parallelism, stage

# A tree is stored as its distinct vectors in pre-order. ``radius`` separates a node's inner and outer subtrees.
NODE_SCHEMA = "shard int, width int, slot bigint, vector array<double>, radius double, ids array<bigint>"
HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Floating-point tolerances for distances and inner products on the unit sphere.
DISTANCE_SLACK, PRODUCT_SLACK = 1e-6, 1e-12


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``vec_id`` and a double-precision ``embedding`` for the rows that are valid for search.

    Drop vectors that are null, empty or zero, have a null or non-finite component, or have no id. Deduplicate by id,
    keeping the smallest vector. Other columns are ignored.
    """
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS array<double>) AS embedding"
    )
    valid_df = typed_df.filter(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    return deduplicate_by_id(valid_df, "vec_id", ["embedding"])


def _norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _lift_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the vectors mapped onto a unit sphere with one extra dimension, and the norm they were divided by."""
    norms = _norms(vectors)
    return (
        np.column_stack(
            [vectors / norms.max(), np.sqrt(1 - (norms / norms.max()) ** 2)]
        ),
        norms.max(),
    )


def _distance(products: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * products, 0))


def _child_ranges(start: int, stop: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + stop) // 2
    return (start + 1, middle), (middle, stop)


def build_tree_layout(
    vectors: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a vantage-point tree and return the vector indices in pre-order, with the radius at each position."""
    points, _ = _lift_to_unit_sphere(vectors)
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, stop = stack.pop()
        if stop - start > leaf_size:
            # Pick the point farthest from the previous vantage point: distances vary most from the boundary.
            vantage = order[stop - 1]
            others = order[start : stop - 1].copy()
            distances = _distance(points[others] @ points[vantage])
            nearest_first, (inner, outer) = np.argsort(
                distances, kind="stable"
            ), _child_ranges(start, stop)
            order[start], order[start + 1 : stop] = vantage, others[nearest_first]
            radii[start] = distances[nearest_first[outer[0] - inner[0]]]
            stack += [inner, outer]
    return order, radii


class TreeSearch:
    """Searches one tree for a batch of queries, keeping the top ``k`` slots of each. Ties are broken by ``names``."""

    def __init__(
        self,
        vectors: np.ndarray,
        radii: np.ndarray,
        names: np.ndarray,
        leaf_size: int,
        relax: float,
    ):
        self.vectors = vectors
        self.radii = radii
        self.names = names
        self.leaf_size = leaf_size
        self.relax = relax
        self.points, self.scale = _lift_to_unit_sphere(vectors)
        self.compared = 0

    def run(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` slots and inner products, best first, padded with slot -1."""
        norms = _norms(queries)
        self.queries, self.units = queries, norms * self.scale
        self.directions = np.column_stack(
            [queries / norms[:, None], np.zeros(len(queries))]
        )
        self.slots, self.scores = np.full((len(queries), k), -1), np.full(
            (len(queries), k), -np.inf
        )
        query_idx = np.arange(len(queries))
        for first_pass in (True, False):
            self._visit(
                0,
                len(self.points),
                query_idx,
                np.ones(len(queries), bool),
                np.zeros(len(queries)),
                first_pass,
            )
        return self.slots, self.scores

    def _visit(
        self,
        start: int,
        stop: int,
        query_idx: np.ndarray,
        on_path: np.ndarray,
        lower_bound: np.ndarray,
        first_pass: bool,
    ) -> None:
        """Search a subtree. Pass one descends to each query's own leaf for a tight radius; pass two visits the rest."""
        search_radius = _distance(self.scores[query_idx, -1] / self.units[query_idx])
        is_active = (
            on_path
            if first_pass
            else (lower_bound - DISTANCE_SLACK) * self.relax <= search_radius
        )
        query_idx = query_idx[is_active]
        on_path = on_path[is_active]
        lower_bound = lower_bound[is_active]
        if start == stop or not len(query_idx):
            return
        is_leaf = stop - start <= self.leaf_size
        self._compare(
            start,
            stop if is_leaf else start + 1,
            query_idx if first_pass else query_idx[~on_path],
        )
        if not is_leaf:
            margin = (
                _distance(self.directions[query_idx] @ self.points[start])
                - self.radii[start]
            )
            inner, outer = _child_ranges(start, stop)
            self._visit(
                *inner,
                query_idx,
                on_path & (margin < 0),
                np.maximum(lower_bound, margin),
                first_pass,
            )
            self._visit(
                *outer,
                query_idx,
                on_path & (margin >= 0),
                np.maximum(lower_bound, -margin),
                first_pass,
            )

    def _compare(self, start: int, stop: int, query_idx: np.ndarray) -> None:
        """Prefilter slots with a matrix product, then rescore top-k candidates with a reproducible sequential sum."""
        k = self.slots.shape[1]
        products = self.directions[query_idx] @ self.points[start:stop].T
        self.compared += products.size
        thresholds = self.scores[query_idx, -1] / self.units[query_idx]
        if stop - start > k and (unfilled := np.isinf(thresholds)).any():
            thresholds[unfilled] = np.partition(products[unfilled], -k, axis=1)[:, -k]
        rows, columns = np.nonzero(products >= thresholds[:, None] - PRODUCT_SLACK)
        hit_queries, slots, updated_queries = (
            query_idx[rows],
            start + columns,
            query_idx[np.unique(rows)],
        )
        exact_scores = (
            (self.queries[hit_queries[chunk]] * self.vectors[slots[chunk]])
            .cumsum(axis=1)[:, -1]
            .copy()
            for chunk in chunk_slices(len(slots), 1024)
        )
        scores = np.concatenate([*exact_scores, self.scores[updated_queries].ravel()])
        hit_queries, slots = np.append(
            hit_queries, updated_queries.repeat(k)
        ), np.append(slots, self.slots[updated_queries])
        order = np.lexsort((self.names[slots], -scores, hit_queries))
        top_k = order[
            np.searchsorted(hit_queries[order], updated_queries)[:, None] + np.arange(k)
        ]
        self.slots[updated_queries], self.scores[updated_queries] = (
            slots[top_k],
            scores[top_k],
        )


@dataclass(frozen=True)
class VantageIndex:
    """One vantage-point tree per shard, held in a ``nodes`` DataFrame that can be saved and loaded like any other."""

    nodes: DataFrame
    shards: int
    leaf_size: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_size: int = 1 << 14, leaf_size: int = 64
    ) -> "VantageIndex":
        """Index all valid vectors, sharding by hashed id so that duplicate vectors cannot cause skew."""
        valid_df = filter_valid_vectors(vectors)
        num_shards = max(2, math.ceil(valid_df.count() / shard_size))

        def build_tree(key, table):
            shard, dim = key
            table = table.sort_by("vec_id")
            matrix = list_to_matrix(table, "embedding", dim.as_py())
            distinct, inverse, counts = np.unique(
                matrix, axis=0, return_inverse=True, return_counts=True
            )
            ids = to_list_array(
                to_vector(table, "vec_id")[np.argsort(inverse.ravel(), kind="stable")],
                sizes_to_bounds(counts),
            )
            order, radii = build_tree_layout(distinct, leaf_size)
            return pa.table(
                {
                    "shard": pa.repeat(shard, len(order)),
                    "width": pa.repeat(dim, len(order)),
                    "slot": np.arange(len(order)),
                    "vector": matrix_to_list(distinct[order]),
                    "radius": radii,
                    "ids": ids.take(order),
                }
            )

        sharded_df = valid_df.selectExpr(
            "*",
            f"int(pmod(xxhash64(vec_id), {num_shards})) AS shard",
            "size(embedding) AS width",
        )
        trees = (
            sharded_df.repartitionById(num_shards, "shard")
            .groupBy("shard", "width")
            .applyInArrow(build_tree, NODE_SCHEMA)
        )
        return cls(stage(trees), num_shards, leaf_size)

    def search(
        self, queries: DataFrame, k: int, relax: float = 1.0, block_size: int = 1 << 14
    ) -> DataFrame:
        """Return the top ``k`` inner products found per valid query: ``query_id``, ``rank``, ``vec_id``, ``score``.

        A query never matches its own id or a vector of a different dimension. Ties go to the smaller ``vec_id``. A
        query with fewer than ``k`` candidates returns them all, and one with none returns no rows. Each task searches
        one tree for one block of queries.
        """
        if relax < 1:
            raise ValueError("relax must be at least 1.")
        valid_df = filter_valid_vectors(queries)
        leaf_size = self.leaf_size
        num_blocks = max(1, math.ceil(valid_df.count() / block_size))

        def search_tree(nodes, block):
            if not (len(nodes) and len(block)):
                return HIT_SCHEMA.empty_table()
            nodes, dim = nodes.sort_by("slot"), nodes["width"][0].as_py()
            ids = pc.list_slice(nodes["ids"].combine_chunks(), 0, k + 1)
            vectors = list_to_matrix(nodes, "vector", dim)
            min_ids = pc.list_element(ids, 0).to_numpy()
            tree = TreeSearch(
                vectors, to_vector(nodes, "radius"), min_ids, leaf_size, relax
            )
            slots, scores = tree.run(list_to_matrix(block, "embedding", dim), k + 1)
            matched_ids = ids.take(slots[slots >= 0])
            hit_idx = pc.list_parent_indices(matched_ids).to_numpy()
            query_ids = to_vector(block, "vec_id")[np.nonzero(slots >= 0)[0]]
            return pa.table(
                [
                    query_ids[hit_idx],
                    matched_ids.flatten(),
                    scores[slots >= 0][hit_idx],
                ],
                schema=HIT_SCHEMA,
            )

        def group_by_tile(df: DataFrame, tiles_sql: str):
            num_tasks = min(
                self.shards * num_blocks, 64 * get_parallelism(df.sparkSession)
            )
            replicated = df.selectExpr("*", f"explode({tiles_sql}) AS tile").selectExpr(
                "*", f"int(tile % {num_tasks}) AS task"
            )
            return replicated.repartitionById(num_tasks, "task").groupBy(
                "task", "tile", "width"
            )

        first_tile = f"pmod(xxhash64(vec_id, 'block'), {num_blocks}) * {self.shards}"
        tree_groups = group_by_tile(
            self.nodes,
            f"sequence(bigint(shard), {self.shards * num_blocks - 1}L, {self.shards}L)",
        )
        with_width = valid_df.withColumn("width", F.size("embedding"))
        query_groups = group_by_tile(
            with_width, f"sequence({first_tile}, {first_tile} + {self.shards - 1})"
        )
        hits = tree_groups.cogroup(query_groups).applyInArrow(
            search_tree, "query_id bigint, vec_id bigint, score double"
        )
        top_k = top_per_group(
            hits.filter("query_id != vec_id"),
            ["query_id"],
            ["score DESC", "vec_id"],
            k,
            "rank",
        )
        return top_k.select("query_id", "rank", "vec_id", "score")
