"""Find benchmark items inside documents: containment search with MinHash.

A short test item hides in a long document when most of the item's word
shingles are in the document's set, however much else the document holds.
Plain MinHash compares sets of like size, so documents are partitioned by
size: a partition for up to 2^k shingles deals hashes into ``BINS`` * 2^k
bins and keeps each bin's smallest. With so many bins, a shingle that an item
and a document share is almost always its bin's smallest in both, and one
equal minimum makes the pair a candidate. Items of few shingles would give
the chance of a miss some weight, so all their shingles are looked up. Each
candidate is verified on the exact sets.

A set holds a text's distinct runs of five words, A-Z in lower case. Items
are read in blocks of bounded size, and each block meets all documents.

Odd input: NULL and empty texts have empty sets, contain nothing and are
contained in nothing; an item with fewer than five words is one shingle and is
found only in a document that is the same words; every document row is
judged by itself; items that repeat an id are reported once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from logloom.llm.arrays import Words, shingle_sets, slices, text_bytes

#: Bins for each shingle of a size partition's largest document.
BINS = 16
#: Items with fewer shingles are looked up by all of them.
FEW = 8
#: Bytes of items searched for at once.
BLOCK_BYTES = 32 << 20


def _minima(shingles: np.ndarray, power: int) -> np.ndarray:
    """The smallest of each bin, for sorted hashes whose leading ``power`` bits name the bin."""
    bins = shingles >> np.uint64(64 - power)
    return shingles[np.append(True, bins[1:] != bins[:-1])] if len(shingles) else shingles


class ItemIndex:
    """Benchmark items as shingle sets, with a table of minima for each size of document."""

    def __init__(self, ids: list[int], texts: pa.Array, size: int) -> None:
        self.ids = ids
        self.sets = shingle_sets(Words(*text_bytes(texts, lower=True)), size)
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def _table(self, power: int) -> tuple[np.ndarray, np.ndarray]:
        if power not in self.tables:
            chosen = [s if len(s) < FEW else _minima(s, power) for s in self.sets]
            owner = np.repeat(np.arange(len(chosen)), [len(s) for s in chosen])
            values = np.concatenate([*chosen, np.zeros(0, np.uint64)])
            order = np.argsort(values, kind="stable")
            self.tables[power] = values[order], owner[order]
        return self.tables[power]

    def search(self, shingles: np.ndarray, percent: int) -> list[tuple[int, float]]:
        """(item id, share of its shingles) of the items that the document contains."""
        power = min(60, (len(shingles) * BINS - 1).bit_length()) if len(shingles) else 0
        if not power:
            return []
        values, owner = self._table(power)
        if not len(values):
            return []
        near = np.minimum(np.searchsorted(values, shingles), len(values) - 1)
        hit = shingles[values[near] == shingles]
        if not len(hit):
            return []
        least = hit[np.isin(hit, _minima(shingles, power), assume_unique=True)]
        found = []
        for some, few in ((least, False), (hit, True)):
            low, high = np.searchsorted(values, some), np.searchsorted(values, some, "right")
            items = {int(i) for a, b in zip(low, high, strict=True) for i in owner[a:b]}
            for i in items:
                item = self.sets[i]
                if (len(item) < FEW) == few:
                    common = len(np.intersect1d(item, shingles, assume_unique=True))
                    if 100 * common >= percent * len(item):
                        found.append((self.ids[i], common / len(item)))
        return found


def _search(shared, size: int, percent: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index: ItemIndex = shared.value
        for batch in slices(batches, "text"):
            found = [index.search(s, percent) for s in shingle_sets(Words(*text_bytes(batch["text"], lower=True)), size)]
            items = pa.array([sorted({i for i, _ in f}) for f in found], pa.list_(pa.int64()))
            share = pa.array([max((x for _, x in f), default=0.0) for f in found], pa.float64())
            yield pa.record_batch([*(batch[n] for n in batch.schema.names), items, share], [*batch.schema.names, "item_ids", "containment"])

    return search


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, column: str = "text", item_key: str = "item_id", size: int = 5, percent: int = 80
) -> DataFrame:
    """``docs`` with ``item_ids``, the items each row contains, and ``containment``, the largest share found."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_key).cast("bigint").alias("id"), F.col(column).alias("text")).where("id is not null and text is not null")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    names = [n for n in docs.columns if n not in ("item_ids", "containment")]
    rows = docs.select([F.col(f"`{n}`").alias("text") if n == column else F.col(f"`{n}`") for n in names])

    def with_found(schema: StructType) -> StructType:
        return StructType([*schema.fields]).add("item_ids", ArrayType(LongType())).add("containment", DoubleType())

    def searched(frame: DataFrame, block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).toArrow()
        index = ItemIndex(own["id"].to_pylist(), pa.concat_arrays(own["text"].chunks) if own.num_rows else pa.array([], pa.string()), size)
        shared = spark.sparkContext.broadcast(index)
        if block:
            frame = frame.withColumnsRenamed({"item_ids": "__ids", "containment": "__share"})
            frame = frame.mapInArrow(_search(shared, size, percent), with_found(frame.schema))
            return frame.withColumns({
                "item_ids": F.array_sort(F.array_union("item_ids", "__ids")), "containment": F.greatest("containment", "__share"),
            }).drop("__ids", "__share")
        return frame.mapInArrow(_search(shared, size, percent), with_found(frame.schema))

    return reduce(searched, range(blocks), rows).withColumnRenamed("text", column)
