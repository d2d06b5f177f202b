"""Connected components of an edge table, computed with iterative joins (based on Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.operators.joins import skew_join
from foldwise.runtime import stage


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from its larger id to its smaller one, dropping duplicates and self-loops."""
    endpoints = F.greatest("one", "other").alias("node"), F.least("one", "other").alias(
        "root"
    )
    return stage(edges.filter("one != other").select(*endpoints).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has one outgoing edge and no incoming edges.

    This check costs one shuffle, compared with four for a full iteration.
    """
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, root, 0, 1) AS (id, downward, from_above)"
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("sum(downward) + max(from_above) AS ways"))
        .filter("ways > 1")
        .isEmpty()
    )


def components(input_edges: DataFrame) -> DataFrame:
    """Return each connected ``node`` with the smallest id in its component as ``root``. Roots get no row of their own.

    ``input_edges`` has two id columns. In each iteration, a node's parent is its smallest neighbour. The edge to the
    parent is redirected to the grandparent, and every other edge to the parents of its endpoints, until the graph is
    a star forest. Parents are aggregated map-side, so the edges of a high-degree node do not all land in one task.
    """
    edges = _orient_edges(input_edges.toDF("one", "other"))
    while not _is_star_forest(edges):
        parents = edges.groupBy("node").agg(F.min("root"))
        with_parents = skew_join(edges, parents.toDF("node", "parent"), ["node"])
        with_parents = skew_join(
            with_parents, parents.toDF("root", "root_parent"), ["root"], "left"
        )
        next_edges = with_parents.selectExpr(
            "if(root = parent, node, parent) AS one",
            "coalesce(root_parent, root) AS other",
        )
        edges = _orient_edges(next_edges)
    return edges
