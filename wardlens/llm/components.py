"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.lookup import join_lookups
from wardlens.sources.scratch import materialize


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller.

    The lookup join salts high-degree nodes to mitigate skew.
    """
    lookup_df = materialize(_get_min_neighbours(edges).withColumnRenamed("high", "low"))
    return join_lookups(edges, {"low": lookup_df}, spread_by="high").selectExpr(
        "high", "coalesce(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges.join(_get_min_neighbours(edges), "high")
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _compute_convergence_stats(edges: DataFrame) -> tuple:
    """Return the edge count and the sum of endpoint ids.

    Steps only merge edges or decrease their endpoints, so these values are unchanged only when the edges are.
    """
    return tuple(
        edges.selectExpr("count(*)", "sum(CAST(high AS DECIMAL(28)) + low)").first()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its connected component.

    ``pairs`` is an edge list with two integer columns. The edge count never increases, and the edges
    stay on the executors, with a checkpoint after each iteration.
    """
    oriented_edges = (
        pairs.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    edges = materialize(oriented_edges.distinct())
    prev_stats = None
    while (stats := _compute_convergence_stats(edges)) != prev_stats:
        edges = materialize(_small_star(_large_star(edges)))
        prev_stats = stats
    return edges.toDF("node", "root")
