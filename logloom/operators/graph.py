"""Connected components of a large graph, as DataFrame rounds.

This is the alternating large-star / small-star algorithm of Kiveris,
Lattanzi, Mirrokni, Rastogi and Vassilvitskii ("Connected Components in
MapReduce and Beyond", 2014). Every edge is kept as (a, b) with a > b. A
large-star step links each node's larger neighbours to the smallest node of
its neighbourhood; a small-star step links each node and its smaller
neighbours to the smallest of them. Each step is one aggregation and one
join over the edge table, so no node's neighbourhood is ever gathered into
one task and no pairs of neighbours are formed. The rounds needed grow as
O(log^2 n) in the number of nodes. When the edge table stops changing,
every edge points from a node to the smallest node of its component.
"""

from __future__ import annotations

import logging
import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def dealt(per_key: DataFrame) -> DataFrame:
    """Deal out an aggregate, one row per key, before a join on that key.

    An aggregate that is joined where it was computed keeps adaptive execution
    from splitting a key with very many rows on the other side.
    """
    return per_key.repartition(int(per_key.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    adj = _both_ways(edges)
    smallest = adj.groupBy("u").agg(F.min("v").alias("mv")).select("u", F.least("mv", "u").alias("m"))
    linked = adj.where(F.col("v") > F.col("u")).join(dealt(smallest), "u")
    return linked.select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    adj = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = adj.groupBy("u").agg(F.min("v").alias("m"))
    neighbours = adj.join(dealt(smallest), "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    selves = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return neighbours.unionByName(selves).where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, checkpoint_every: int = 1, max_rounds: int = 1000) -> DataFrame:
    """(node, component) for every node that has an edge; component = smallest node id.

    ``edges`` has columns ``a`` and ``b`` (node ids, either order, no NULLs).
    Lineage is cut with a reliable checkpoint after every ``checkpoint_every``
    rounds, in the folder the session names for checkpoints.
    """
    current = (
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where(F.col("a") != F.col("b"))
        .distinct()
        .checkpoint()
    )
    rounds = 0
    while True:
        rounds += 1
        started = time.time()
        nxt = small_star(large_star(current))
        nxt = nxt.checkpoint() if rounds % checkpoint_every == 0 else nxt.persist(StorageLevel.MEMORY_AND_DISK)
        changed = nxt.join(current, ["a", "b"], "left_anti").limit(1).count()
        if not changed:
            changed = current.join(nxt, ["a", "b"], "left_anti").limit(1).count()
        log.info("components round %d: %.2fs, changed=%s", rounds, time.time() - started, bool(changed))
        current = nxt
        if not changed:
            break
        if rounds >= max_rounds:
            raise RuntimeError("connected components did not converge")
    members = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.unionByName(roots).groupBy("node").agg(F.min("component").alias("component"))
