"""Compute the connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from prepkit.llm.frames import materialize_aggregate


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node that is connected to a smaller node.

    ``edges_df`` is a two-column edge list, and ``root`` is the smallest node in the component. Each
    iteration moves a node's edges to its smallest neighbour and applies one step of pointer
    jumping, so path lengths halve and the edge count never grows. The only per-node aggregate is a
    minimum, so nodes may have any degree.
    """
    oriented_df = _orient_edges(edges_df.toDF("a", "b").withColumn("moved", lit(True)))
    while not oriented_df.where("moved").isEmpty():
        min_roots_df = materialize_aggregate(
            oriented_df.groupBy("node").agg(F.min("root").alias("least")), "least"
        )
        next_root = coalesce("next", "root")
        is_min_root = col("root") == col("least")
        oriented_df = _orient_edges(
            oriented_df.join(min_roots_df, "node")
            .join(min_roots_df.toDF("root", "next"), "root", "left")
            .select(
                when(is_min_root, col("node")).otherwise(col("least")).alias("a"),
                next_root.alias("b"),
                (~is_min_root | col("next").isNotNull()).alias("moved"),
            )
        )
    return oriented_df.select("node", "root")


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    """Orient ``(a, b)`` edges from larger to smaller node, dropping duplicates and self-loops."""
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("root")
    distinct_df = (
        edges_df.where("a != b").groupBy(*endpoints).agg(F.max("moved").alias("moved"))
    )
    return materialize_aggregate(distinct_df, "links")
