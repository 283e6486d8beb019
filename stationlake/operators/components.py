"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each iteration only aggregates minima and joins them back, so high-degree nodes do not create oversized tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.columns import join_skewed_summary
from stationlake.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with the smallest ID connected to it, as ``component``.

    The smallest node of each component has no row in the result.
    """
    src, dst = (F.col(name) for name in edge_list.columns)
    edges = (
        edge_list.where(src != dst)
        .select(F.greatest(src, dst), F.least(src, dst))
        .toDF("node", "component")
    )
    while True:
        edges = materialize(_apply_small_star(edges))
        if _is_star_forest(edges):
            return edges
        edges = _apply_large_star(edges)


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    return (
        _with_min_neighbor(edges)
        .select(
            F.explode(F.array("node", "component")).alias("node"),
            F.col("smallest").alias("component"),
        )
        .where(F.col("node") != F.col("component"))
        .distinct()
    )


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = edges.groupBy(F.col("node").alias("hub")).agg(
        F.min("component").alias("smallest")
    )
    joined = join_skewed_summary(
        edges.withColumnRenamed("component", "hub"), min_neighbors, "hub", "left"
    )
    return joined.select("node", F.coalesce("smallest", "hub").alias("component"))


def _with_min_neighbor(edges: DataFrame) -> DataFrame:
    return join_skewed_summary(
        edges, edges.groupBy("node").agg(F.min("component").alias("smallest")), "node"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("component", "node")).alias("points", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg((F.max("points") * F.count("*")).alias("links"))
        .where("links > 1")
        .isEmpty()
    )
