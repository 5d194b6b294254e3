"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Neither step increases the edge count, the number of rounds is polylogarithmic, and no task needs all edges of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.llm.frames import checkpoint_and_clean_up, with_group_aggregates


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for the graph given by the two-column ``edges``.

    Each component is identified by its smallest node, which gets no row of its own. Self-loops, duplicate edges
    and edges with a null endpoint are ignored.
    """
    oriented = (
        edges.toDF("a", "b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .where("high > low")
    )
    current_edges = checkpoint_and_clean_up(oriented.distinct())
    while not _is_star_forest(current_edges):
        current_edges = checkpoint_and_clean_up(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "other", F.min("other").alias("smallest")
    )
    return with_min.where("other > node").selectExpr(
        "other AS high", "least(node, smallest) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min = with_group_aggregates(
        edges, ["high"], "low", F.min("low").alias("smallest")
    )
    return with_min.selectExpr(
        "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("smallest"), F.count("*").alias("degree"))
    )
    return not nodes.where("smallest < node AND degree > 1").count()
