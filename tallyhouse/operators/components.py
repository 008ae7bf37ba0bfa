"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
edges never grows, and long chains shrink geometrically instead of by one edge per iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup_join
from tallyhouse.session import drops_spent_stages, materialize


@drops_spent_stages
def connected_components(links: DataFrame, one_end: str, other_end: str) -> DataFrame:
    """Return (node, root) for each non-root node. The root is the component's smallest node."""
    directed_edges = links.select(
        F.greatest(one_end, other_end).alias("node"),
        F.least(one_end, other_end).alias("neighbor"),
    )
    edges = _materialize_canonical_edges(directed_edges)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.withColumnRenamed("neighbor", "root")


def _materialize_canonical_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate and materialize edges that point to a smaller neighbor."""
    return materialize(edges.filter(F.col("node") != F.col("neighbor")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that points to a smaller neighbor has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("neighbor", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()


def _smallest_neighbors(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("node").agg(F.min("neighbor").alias("smallest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the smallest node in its neighborhood."""
    min_neighbors = _smallest_neighbors(edges).withColumnRenamed("node", "neighbor")
    joined_df = lookup_join(
        edges, min_neighbors, ["neighbor"], "left", spread_by="node"
    )
    return _materialize_canonical_edges(
        joined_df.select("node", F.coalesce("smallest", "neighbor").alias("neighbor"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    joined_df = lookup_join(
        edges, _smallest_neighbors(edges), ["node"], spread_by="neighbor"
    )
    is_smallest = F.col("neighbor") == F.col("smallest")
    node = F.when(is_smallest, F.col("node")).otherwise(F.col("neighbor"))
    return _materialize_canonical_edges(
        joined_df.select(node.alias("node"), F.col("smallest").alias("neighbor"))
    )
