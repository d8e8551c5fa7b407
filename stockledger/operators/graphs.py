"""Graph reachability over edge tables, using iterative joins.

Each iteration is materialized to shared storage, which truncates the query plan and limits
recomputation after executor loss to one iteration. Loops run to convergence, with no depth limit.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from stockledger.frames import union_all
from stockledger.operators.matching import skew_safe_join
from stockledger.sources.scratch import materialize, materialize_with_counts


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Roots get no row.

    ``raw_edges`` has two columns, one per endpoint. Uses the alternating large-star, small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge
    count never exceeds the input's, and a path of length n converges in about log(n) iterations.
    """
    columns = raw_edges.columns
    edges = raw_edges.select(
        greatest(*columns).alias("node"), least(*columns).alias("root")
    )
    edges = materialize(edges.filter("node > root").distinct(), "components")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return edges


def _min_roots(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint's neighbourhood."""
    next_roots = _min_roots(edges).withColumnRenamed("node", "root")
    joined = skew_safe_join(edges, next_roots, ["root"], "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        skew_safe_join(edges, _min_roots(edges), ["node"])
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root has a root of its own."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (member, roots)")
    nodes = endpoints.groupBy("member").agg(
        expr("sum(roots) > 0 AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()


def nearest_origins(
    origins: DataFrame, edges: DataFrame, graph_key: Sequence[str]
) -> DataFrame:
    """Run a multi-source breadth-first search on each graph identified by ``graph_key``.

    ``origins`` holds ``node`` values, and ``edges`` go from ``node`` to ``next_node``. Returns each
    reachable ``node`` with its minimum ``hops`` and nearest ``origin``, breaking ties by smallest
    origin. Once a node is visited, its incoming edges are replaced by one row with its origin, so
    each iteration reads fewer edges than the last. A node's distinct edges go to a single task.
    """
    key = [*graph_key, "node"]
    min_origin = F.min("origin").over(Window.partitionBy(*graph_key, "next_node"))
    candidates = union_all(
        [edges, origins.selectExpr(*graph_key, "node AS next_node", "node AS origin")]
    )
    levels = []
    while True:
        resolved = candidates.withColumn("origin", min_origin).selectExpr(
            *graph_key, "if(origin IS NULL, node, NULL) AS node", "next_node", "origin"
        )
        state, counts = materialize_with_counts(
            resolved.distinct(), "search", "origin", "node"
        )
        frontier_size, n_remaining_edges = counts
        frontier = state.filter("origin IS NOT NULL").selectExpr(
            *graph_key, "next_node node", "origin"
        )
        levels.append(frontier.selectExpr(*key, f"{len(levels)}L AS hops", "origin"))
        if not frontier_size or not n_remaining_edges:
            return union_all(levels)
        candidates = (
            state.filter("origin IS NULL").drop("origin").join(frontier, key, "left")
        )
