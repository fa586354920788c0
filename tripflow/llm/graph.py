"""Connected components of a large graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm import tables


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its least node.

    Every round points each node to its least neighbour, follows these pointers
    four steps, merges the nodes that meet and keeps the edges between merged
    nodes only, so the graph shrinks until no edge is left.
    """
    edges = tables.saved(edges.select("a", "b").distinct(), "edges")
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = tables.saved(nodes.withColumn("component", F.col("node")), "components")
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        both = edges.select("a", "b").union(edges.select("b", "a"))
        merged = both.groupBy("a").agg(F.min("b").alias("to")).where("to < a")
        for _ in range(2):
            merged = tables.saved(merged, "merged-nodes")
            further = merged.select(F.col("a").alias("to"), F.col("to").alias("next"))
            merged = merged.join(further, "to", "left").select("a", F.coalesce("next", "to").alias("to"))
        merged = tables.saved(merged, "merged-nodes")

        def moved(df: DataFrame, column: str) -> DataFrame:
            df = df.join(merged.select(F.col("a").alias(column), "to"), column, "left")
            return df.withColumn(column, F.coalesce("to", column)).drop("to")

        labels = tables.saved(moved(labels, "component"), "components")
        edges = tables.saved(moved(moved(edges, "a"), "b").where("a <> b").distinct(), "edges")
    return labels
