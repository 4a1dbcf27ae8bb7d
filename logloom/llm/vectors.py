"""Find near-duplicate embeddings with an inverted multi-index.

Vectors are compared only within a label, by cosine. Two codebooks are fitted,
one for each half of the unit vectors, and a vector's cell is the pair of its
nearest centroids. From each vector, a multi-sequence traversal visits cells
in order of the summed distance to their two centroids, and stops where the
target recall is reached: the stopping distance is measured beforehand on
vectors moved exactly as far as the threshold allows. Visitors are compared
with all vectors of the cell, in double precision.

The grid has a cell for every 200 vectors, however many there are. A vector
then visits more cells, about as the square root of their number.

Vectors with equal components are one node with a weight. The vectors of a
crowded cell and its visitors are both dealt into parts, and each part of the
one meets each part of the other on its own, so neither copies nor dense cells
gather in one task. Pairs are counted inside the tasks rather than written out.

Odd input: vectors that are NULL, zero, empty, or hold NULL or non-finite
components link with nothing, as do those with a NULL label or id; vectors of
different lengths never link; rows that repeat an id are each counted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import grouped, stored
from logloom.llm.components import components

#: Vectors that the codebooks and the stopping distance are fitted on.
SAMPLE = 20_000
#: Vectors of one cell, and visitors of it, that are compared at once.
PART = 2048
_MEETING = ["length", "label", "cell", "part", "visitors"]


def _codebook(rows: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids by k-means from a fixed start."""
    centres = rows[np.linspace(0, len(rows) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(rows, centres).argmin(1)
        for i in range(size):
            if (own := nearest == i).any():
                centres[i] = rows[own].mean(0)
    return centres


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((rows**2).sum(1)[:, None] + (centres**2).sum(1) - 2 * rows @ centres.T, 0)


class MultiIndex:
    """Codebooks for the two halves of unit vectors, and how far to look around a vector."""

    def __init__(self, sample: np.ndarray, cells: int, cosine: float, recall: float) -> None:
        size = max(1, min(int(math.sqrt(cells)), len(sample) // 16))
        self.half = sample.shape[1] // 2
        self.books = [_codebook(sample[:, : self.half], size), _codebook(sample[:, self.half :], size)]
        self.reach = 0.0
        # Move sample vectors to the threshold in random directions, and see how far their cells are.
        some = sample[:4000]
        away = np.random.default_rng(5).normal(size=some.shape)
        away -= (away * some).sum(1, keepdims=True) * some
        away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
        moved = cosine * some + math.sqrt(1 - cosine**2) * away
        # The nearest cell is that of the nearest centroids, so the halves are looked at one by one.
        gap = np.zeros(len(some))
        for part, book in zip((slice(self.half), slice(self.half, None)), self.books, strict=True):
            own, other = _distances(some[:, part], book), _distances(moved[:, part], book)
            gap += np.take_along_axis(own, other.argmin(1)[:, None], 1)[:, 0] - own.min(1)
        self.reach = float(np.quantile(gap, recall)) + 1e-9

    def visits(self, row: np.ndarray) -> list[int]:
        """Cells in order of distance, the vector's own first, up to the reach."""
        left, right = (_distances(x[None], book)[0] for x, book in zip((row[: self.half], row[self.half :]), self.books, strict=True))
        a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
        limit = left[a[0]] + right[b[0]] + self.reach
        # For each left centroid, near ones first, the right centroids within the limit are a prefix.
        found = []
        for i in a[: np.searchsorted(left[a], limit - right[b[0]], "right")].tolist() or [int(a[0])]:
            for j in b[: np.searchsorted(right[b], limit - left[i], "right")].tolist():
                found.append((left[i] + right[j], i * len(right) + j))
        found.sort()
        own = int(a[0]) * len(right) + int(b[0])
        return [own, *(cell for _, cell in found if cell != own)]


def _usable(values: list | None) -> bool:
    if not values or None in values:
        return False
    row = np.array(values, np.float64)
    return bool(np.isfinite(row).all() and row.any())


def _unit(values: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision, whatever the scale."""
    values = values / np.abs(values).max(-1, keepdims=True)
    return values / np.linalg.norm(values, axis=-1, keepdims=True)


def _unit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch["embedding"].to_pylist()
        units = [_unit(np.array(r, np.float64)).tobytes() if _usable(r) else None for r in rows]
        yield pa.record_batch([batch["vec_id"], batch["label"], pa.array(units, pa.binary())], ["vec_id", "label", "unit"])


def _visit(shared):
    """A row for the vector's own cell and for each cell that it visits."""
    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 1000):
                some = batch.slice(low, 1000)
                visited = []
                for unit in some["unit"].to_pylist():
                    row = np.frombuffer(unit)
                    index = shared.value.get(len(row))
                    visited.append(index.visits(row) if index else [0])
                yield pa.record_batch([*some.columns, pa.array(visited, pa.list_(pa.int32()))], [*some.schema.names, "visited"])

    return visit


def _compare(cosine: float):
    """Count links and join groups, for one part of a cell's vectors and one part of its visitors."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, _MEETING):
            home = table["home"].to_numpy()
            node, weight = table["node"].to_numpy(), table["weight"].to_numpy()
            units = np.frombuffer(b"".join(table["unit"].to_pylist())).reshape(len(node), -1)
            visited, own = table["visited"].to_pylist(), np.flatnonzero(home)
            # A pair is met in both cells if each vector visits the other's; each is then counted at home.
            owns = np.array([v[0] for v in visited])
            reach = [set(visited[i]) for i in own.tolist()]
            counts, parent = np.zeros(len(node), np.int64), np.arange(len(node))
            for low in range(0, len(node), 1024):
                others = np.arange(low, min(low + 1024, len(node)))
                # Parts of the same cell show each other all their vectors as visitors.
                near = (units[own] @ units[others].T >= cosine) & (node[own][:, None] != node[others]) & ~home[others]
                counts[own] += near @ weight[others]
                for k in np.flatnonzero(near.any(1)).tolist():
                    hits = others[near[k]]
                    missed = [h for h in hits.tolist() if int(owns[h]) not in reach[k]]
                    counts[missed] += weight[own[k]]
                    roots = np.unique(parent[np.append(hits, own[k])])
                    parent[np.isin(parent, roots)] = roots[0]
            some = np.flatnonzero((counts > 0) | (parent != np.arange(len(node))))
            if len(some):
                yield pa.record_batch([pa.array(node[some]), pa.array(counts[some]), pa.array(node[parent[some]])], ["node", "links", "with"])

    return compare


def meetings(placed: DataFrame) -> DataFrame:
    """A row for each vector in each comparison that it takes part in, at home or as a visitor."""
    visits = placed.select("*", F.explode("visited").alias("cell")).withColumn("home", F.col("cell") == F.get("visited", F.lit(0)))
    cells = visits.groupBy("length", "label", "cell").agg(
        F.ceil(F.count_if("home") / PART).cast("int").alias("parts"), F.ceil(F.count("*") / PART).cast("int").alias("visitor_parts")
    )
    visits = visits.join(stored(cells.where("parts > 0"), "cells"), ["length", "label", "cell"])

    def one(parts: str) -> Column:
        return F.pmod(F.xxhash64("node"), parts).cast("int")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    visitors = visits.withColumn("home", F.lit(False)).withColumn("part", every("parts")).withColumn("visitors", one("visitor_parts"))
    homes = visits.where("home").withColumn("part", one("parts")).withColumn("visitors", every("visitor_parts"))
    return visitors.unionByName(homes).drop("parts", "visitor_parts")


def near_duplicate_vectors(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", label: str = "label", cosine: float = 0.93, recall: float = 0.995
) -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    ``n_links`` counts the other vectors linked directly, copies included;
    ``component_id`` is the smallest id reachable by links; a row is kept if
    that is its own id.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("bigint").alias("vec_id"), F.col(column).alias("embedding"), F.col(label).cast("bigint").alias("label"))
    units = stored(rows.mapInArrow(_unit_rows, "vec_id bigint, label bigint, unit binary"), "units")
    usable = units.where("unit is not null and label is not null and vec_id is not null")
    nodes = stored(usable.groupBy("label", "unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("weight")), "nodes")

    lengths = nodes.groupBy((F.octet_length("unit") / 8).cast("int").alias("length")).count().collect()
    indexes = {}
    for length, count in lengths:
        own = nodes.where(F.octet_length("unit") == 8 * length)
        chosen = own.where(F.pmod(F.xxhash64("node"), F.lit(1_000_003)) < SAMPLE / count * 1_000_003).select("unit").toPandas()["unit"]
        if length > 1 and len(chosen) > 1:
            sample = np.frombuffer(b"".join(map(bytes, chosen))).reshape(-1, length)
            indexes[length] = MultiIndex(sample, max(count // 200, 1), cosine, recall)
    shared = spark.sparkContext.broadcast(indexes)

    schema = "label bigint, unit binary, node bigint, weight bigint, visited array<int>"
    placed = stored(nodes.mapInArrow(_visit(shared), schema).withColumn("length", F.octet_length("unit")), "visits")
    dealt = meetings(placed).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *_MEETING)
    met = stored(dealt.sortWithinPartitions(*_MEETING).mapInArrow(_compare(cosine), "node bigint, links bigint, with bigint"), "met")

    groups = components(met.select(F.col("node").alias("a"), F.col("with").alias("b")))
    counts = met.groupBy("node").agg(F.sum("links").alias("links"))
    result = nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "label", "unit", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    result = stored(result, "result")
    matched = units.join(result, ["label", "unit"], "left")
    return matched.select(
        F.col("vec_id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False)))
