"""Bounded-memory summaries of heavy hitters, and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, key: str, share: float, tracked: int) -> DataFrame:
    """Keys whose estimated count reaches ``share`` of all non-NULL ones, from one pass that tracks a bounded number of keys."""
    top = F.call_function("approx_top_k", F.col(key), F.lit(int(1 / share) + 1), F.lit(tracked))
    found = df.where(F.col(key).isNotNull()).agg(top.alias("top"), F.count(key).alias("total"))
    return found.select("total", F.inline("top")).where(F.col("count") >= share * F.col("total")).select(
        F.col("item").alias(key), F.col("count").alias("est")
    )


def connected_min_labels(nodes: DataFrame, edges: DataFrame, node: str = "node", checkpoint=None) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    Alternates min-label propagation over edges with pointer jumping
    (label := label of label) until no label changes; every round is a pair of
    joins and a partial-aggregated ``min``, and ``checkpoint`` cuts the lineage.
    """
    src_dst = edges.select(F.col("src"), F.col("dst"))
    labels = nodes.select(F.col(node).alias("v"), F.col(node).alias("label"))
    while True:
        spread = src_dst.join(labels.withColumnRenamed("v", "dst"), "dst").select(F.col("src").alias("v"), "label")
        merged = labels.unionByName(spread).groupBy("v").agg(F.min("label").alias("label"))
        target = merged.select(F.col("v").alias("label"), F.col("label").alias("label_of_label"))
        hop = merged.join(target, "label").select("v", F.least("label", "label_of_label").alias("label"))
        new = hop.groupBy("v").agg(F.min("label").alias("label"))
        if checkpoint is not None:
            new = checkpoint(new)
        old = labels.select("v", F.col("label").alias("old_label"))
        changed = new.join(old, "v").where(F.col("label") != F.col("old_label")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.select(F.col("v").alias(node), "label")
