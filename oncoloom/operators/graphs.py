"""Graph algorithms on DataFrames. Both take about log n iterations on a path of n edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoloom.operators.relational import skew_safe_join
from oncoloom.workspace import materialize


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least(F.min("other"), "node").alias("lowest")
    )
    return skew_safe_join(edges, min_neighbours, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.unionByName(
        edges.selectExpr("other AS node", "node AS other")
    )
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("other > node")
    return larger_neighbours.selectExpr("other AS node", "lowest AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    with_min = _with_min_neighbour(edges)
    return with_min.selectExpr(
        "if(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    degrees = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its connected ``component``.

    A component is identified by its minimum node, which has no output row. This is the
    alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), written with aggregates and joins so that no task collects all the neighbours of a
    high-degree node.
    """
    src_col, dst_col = edges.columns
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    directed_edges = materialize(directed_edges.filter("node <> other").distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    return directed_edges.withColumnRenamed("other", "component")


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and ``depth`` in a forest of (``node``, ``parent``) edges.

    Roots have no row in the input or the output. Pointer jumping doubles the distance covered
    in each iteration.
    """
    paths = materialize(
        edges.selectExpr("node", "parent AS root", "1 AS depth", "true AS moved")
    )
    while not paths.filter("moved").isEmpty():
        next_hops = paths.selectExpr(
            "node AS root", "root AS next_root", "depth AS next_depth"
        )
        paths = materialize(
            skew_safe_join(paths, next_hops, ["root"], "left").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "depth + coalesce(next_depth, 0) AS depth",
                "next_root IS NOT NULL AS moved",
            )
        )
    return paths.drop("moved")
