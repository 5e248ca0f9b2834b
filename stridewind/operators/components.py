"""Connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations is
logarithmic in the length of the longest chain, and the number of edges never grows. Each node's neighbours
are aggregated to their minimum and joined back, so a high-degree node's adjacency list is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from stridewind.operators.joins import prepare_lookup
from stridewind.storage import LoopState


def _lowest_neighbour(edges: DataFrame, node_col: str) -> DataFrame:
    return prepare_lookup(
        edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher neighbours to its lowest neighbour."""
    joined = edges.join(_lowest_neighbour(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its lowest neighbour."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = edges.join(_lowest_neighbour(edges, "high"), "high")
    return joined.select(new_high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        (bool_or("is_high") & (count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the lowest node in its component. Roots themselves get no row."""
    canonical_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    state = LoopState()
    current_edges = state.advance(canonical_edges.filter("high <> low").distinct())
    while not _is_star_forest(current_edges):
        current_edges = state.advance(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "root")
