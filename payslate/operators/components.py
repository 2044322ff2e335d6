"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows
logarithmically with path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payslate.operators.skew import HotKeys, salted_join
from payslate.session import checkpoint

_MIN_HUB_EDGES = 200


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node in a two-column edge list of integer ids.

    The root is the lowest id in each component.
    """
    edges = (
        edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS neighbour")
    )
    edges = checkpoint(edges.distinct())
    while (hubs := _find_hubs_unless_converged(edges)) is not None:
        edges = checkpoint(_small_star(checkpoint(_large_star(edges, hubs)), hubs))
    return edges.withColumnRenamed("neighbour", "root")


def _large_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Link each node's higher neighbours to the minimum node in its neighbourhood."""
    reversed_edges = edges.selectExpr("neighbour AS node", "node AS neighbour")
    relinked = salted_join(
        reversed_edges, _find_min_neighbours(edges), ["node"], hubs, how="left"
    )
    return relinked.selectExpr(
        "neighbour AS node", "coalesce(lowest, node) AS neighbour"
    )


def _small_star(edges: DataFrame, hubs: HotKeys) -> DataFrame:
    """Link each node and its lower neighbours to its minimum neighbour."""
    with_min_neighbour = salted_join(edges, _find_min_neighbours(edges), ["node"], hubs)
    relinked = with_min_neighbour.selectExpr(
        "IF(neighbour = lowest, node, neighbour)", "lowest"
    )
    return relinked.toDF("node", "neighbour").distinct()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("neighbour").alias("lowest"))


def _find_hubs_unless_converged(edges: DataFrame) -> HotKeys | None:
    """Return the high-degree nodes, or None on convergence, when every node with a lower neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, neighbour, false) AS (node, has_lower)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("has_lower").alias("has_lower")
    )
    if not degrees.filter("has_lower AND degree > 1").count():
        return None
    hubs = degrees.filter(F.col("degree") > _MIN_HUB_EDGES).select("node", "degree")
    return HotKeys.among(edges, "node", ["neighbour"], hubs)
