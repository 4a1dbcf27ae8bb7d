"""Word arrays: the words of many texts as NumPy arrays, inside Spark tasks.

Operators that look at every word of a corpus hand whole Arrow batches to
these helpers. A word is a run of bytes other than ASCII white space
(space and 0x09 to 0x0D) and is represented by a 64-bit hash, so one pass of
array operations replaces a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import checkpoint_dir, new_work_dir

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[_SPACE] = 0
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes hashed at once; bounds the temporary arrays for texts of any length.
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _GOLDEN
    return x ^ (x >> np.uint64(32))


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``limit`` bytes of text each; no text is cut."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offset of each text and the end); NULL is an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return (_LOWER[data] if lower else data), offsets - offsets[0]


def word_bytes(data: np.ndarray) -> np.ndarray:
    """The bytes of all words, one word right after the other."""
    return data[~_SPACE[data]]


class Words:
    """The words of several texts.

    ``hashes`` holds one value per word; the words of text ``i`` are
    ``first[i]`` to ``first[i + 1]``; ``starts`` and ``ends`` are byte
    positions in the joined texts.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        space = _SPACE[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[bounds] = True
        solid = ~space
        before, after = edge[:-1].copy(), edge[1:].copy()
        before[1:] |= space[:-1]
        after[:-1] |= space[1:]
        self.starts = np.flatnonzero(solid & before)
        self.ends = np.flatnonzero(solid & after) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.hashes = self._hash(data)

    def __len__(self) -> int:
        return len(self.starts)

    def _hash(self, data: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        longest = int((self.ends - self.starts).max(initial=0))
        powers = np.cumprod(np.full(longest, _GOLDEN, np.uint64))
        low = 0
        while low < len(out):
            high = max(low + 1, int(np.searchsorted(self.ends, self.starts[low] + _PIECE)))
            begins, base, end = self.starts[low:high], self.starts[low], self.ends[high - 1]
            steps = np.diff(np.append(begins, end))
            place = np.arange(end - base) - np.repeat(begins - base, steps)
            # White space counts as zero, so places past a word's end are harmless.
            np.minimum(place, longest - 1, out=place)
            out[low:high] = np.add.reduceat(_BYTES[data[base:end]] * powers[place], begins - base)
            low = high
        return mix(out)


def sequences(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by first word; runs may cross texts."""
    count = max(len(hashes) - length + 1, 0)
    total = np.full(count, length, np.uint64)
    for place in range(length):
        total = total * _GOLDEN + hashes[place : place + count]
        total ^= total >> np.uint64(31)
    return mix(total)


def shingle_sets(words: Words, size: int = 5) -> list[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has none.
    """
    runs, sets = sequences(words.hashes, size), []
    for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if high - low >= size:
            sets.append(np.unique(runs[low : high - size + 1]))
        else:
            sets.append(sequences(words.hashes[low:high], high - low) if high > low else runs[:0])
    return sets


def bucket_count(spark: SparkSession, df: DataFrame, column: str = "text", each: int = 16 << 20) -> int:
    """Partitions for shuffles that move a corpus: one per ``each`` bytes of text, and no fewer than the session's."""
    total = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // each))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back, so that lost executors cost no rework."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each key, from batches that are sorted by integer ``keys``; one group is held at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys], 1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist(), len(values)]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            key = tuple(values[low])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
            last = key
    if held:
        yield pa.Table.from_batches(held)
