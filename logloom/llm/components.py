"""Connected components by repeated contraction, for links between documents or vectors.

Every node points to the smallest node beside it, and each edge is then
replaced by an edge between the nodes pointed to. Nodes that have merged
leave the table, so it shrinks by a constant factor a round. Each round is
written to the shared checkpoint folder; only joins of plain tables meet a
node with very many edges, and adaptive execution splits those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node."""
    edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    labels = None
    while True:
        both = edges.select(F.col("b").alias("node"), F.col("a").alias("parent")).unionByName(
            edges.select(F.col("a").alias("node"), F.col("a").alias("parent"))
        )
        parents = stored(both.groupBy("node").agg(F.min("parent").alias("parent")), "parents")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "component")
        else:
            moved = parents.select(F.col("node").alias("component"), "parent")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("parent", "component").alias("component"))
        if edges.isEmpty():
            return stored(labels, "components")
        near = parents.select(F.col("node").alias("a"), F.col("parent").alias("x"))
        far = parents.select(F.col("node").alias("b"), F.col("parent").alias("y"))
        edges = stored(
            edges.join(near, "a").join(far, "b").where("x != y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "edges",
        )
