"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, struct, when

from shelfcast.llm.skew import with_group_aggregates
from shelfcast.llm.workspace import Workspace


def connected_components(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Rewire ``(high, low)`` edges until each component is a star centered on its smallest node.

    Every edge must have ``high > low``. The result has one row per node, excluding the smallest in
    each component. The iteration count is logarithmic in the size of the largest component. Each
    iteration is materialized and never increases the number of edges.
    """
    while not _has_converged(edges):
        edges = workspace.hold(
            _small_star(workspace.hold(_large_star(edges), "links")), "links"
        )
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node = least(F.min("neighbour"), F.min("node"))
    neighbours = with_group_aggregates(
        _symmetrize_edges(edges),
        ["node"],
        {"least": min_node, "most": F.max("neighbour")},
        spread_by="neighbour",
        having=col("most") > col("node"),
    )
    larger_neighbours = neighbours.filter(col("neighbour") > col("node"))
    return larger_neighbours.select(
        col("neighbour").alias("high"), col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_aggregates(
        edges, ["high"], {"least": F.min("low")}, spread_by="low"
    )
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return neighbours.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has exactly one edge."""
    by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = by_node.agg(
        count("*").alias("links"), F.min("neighbour").alias("least")
    )
    return node_stats.filter(
        (col("links") > 1) & (col("least") < col("node"))
    ).isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = [
        struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
        for node, neighbour in (("high", "low"), ("low", "high"))
    ]
    return edges.select(inline(array(*directed_edges)))
