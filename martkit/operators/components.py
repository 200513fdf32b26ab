"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). In
practice the number of iterations is logarithmic in the length of the longest path. Both steps are
a ``min`` per node and a join, so a high-degree node's neighbours are never collected in one task.
"""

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

from martkit.operators.grouping import prepare_for_skew_join
from martkit.sources.scratch import IterationCheckpoint


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its component.

    Root nodes, including those with no edge to another node, are omitted.
    """
    checkpoint = IterationCheckpoint()
    current_edges = checkpoint.store(
        edges.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpoint.store(_small_star(_large_star(current_edges)))
    return current_edges.select(col("high").alias("node"), col("low").alias("root"))


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    """Return the smallest neighbour of each node that has a smaller one, keyed by ``node_col``."""
    return prepare_for_skew_join(
        edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(_find_min_neighbours(edges, "low"), "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(_find_min_neighbours(edges, "high"), "high")
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("links_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("links_down").alias("down"), count("*").alias("all")
    )
    return degrees.where((col("down") == 1) & (col("all") > 1)).isEmpty()
