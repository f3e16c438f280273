"""Connected components of an undirected graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows, and a chain of n nodes converges in
about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadhouse.operators.joins import lookup_join
from spreadhouse.storage import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by its minimum node."""
    canonical_edges = materialize(
        edges.filter(F.col(src_col) != F.col(dst_col))
        .select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(canonical_edges):
        canonical_edges = materialize(
            _small_star(materialize(_large_star(canonical_edges)))
        )
    roots_df = canonical_edges.select(F.col("low").alias("high"), "low").distinct()
    return canonical_edges.unionByName(roots_df).toDF("node", "component")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours_df = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined_df = lookup_join(edges, min_neighbours_df, ["low"], "left")
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined_df = lookup_join(edges, _find_min_neighbours(edges), ["high"])
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined_df.select(node.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges.unpivot([], ["high", "low"], "end", "node")
    is_unconverged = (F.count("*") > 1) & F.bool_or(F.col("end") == "high")
    return (
        endpoints_df.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
