"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
number of iterations grows with the logarithm of a component's size rather than with its diameter,
and the edge count never increases. Each step is a grouped minimum and a join; no adjacency lists
are built.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillbook.runtime import materialize
from tillbook.scaling.joins import salted_join
from tillbook.scaling.limits import MAX_GROUP_ROWS


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Return each non-isolated ``node`` with its smallest reachable node ID as ``component``."""
    oriented_edges = input_edges.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    edges = materialize(oriented_edges.where(col("high") != col("low")), "edges")
    while True:
        needs_iteration, max_degree = _get_convergence_stats(edges)
        if not needs_iteration:
            break
        join_fn = (
            salted_join if max_degree > MAX_GROUP_ROWS.of(edges) else DataFrame.join
        )
        edges = materialize(_small_star(_large_star(edges, join_fn), join_fn), "edges")
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_fn(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, join_fn: Callable[..., DataFrame]) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = join_fn(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    child = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("lowest").alias("low")).distinct()


def _get_convergence_stats(edges: DataFrame) -> tuple[bool | None, int | None]:
    """Return whether any non-root node still has multiple edges, and the maximum node degree."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("down", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("down").alias("down"), count("*").alias("edges")
    )
    return tuple(nodes.selectExpr("any(down = 1 AND edges > 1)", "max(edges)").first())
