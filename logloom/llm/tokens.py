"""Write documents as token ids in ORC files, and read them back.

Documents are sorted by id and encoded with a tokenizer of the ``tokenizers``
library; an end id follows each document. The ORC files hold one row per
document: its id, its place within the file and its ids as an integer array.
ORC stores the ids with integer run-length encoding in stripes that readers
load in parallel. Row indexes (smallest and largest value per row group) and
Bloom filters on the document id let a reader that looks for few documents
skip the rest.

Texts repeat most of their words, so a task encodes each distinct word of a
batch once. Cutting before a mark that follows a letter,
after a line end, and before a single space between two visible characters is
safe for byte-level BPE, whose patterns always start a new piece there.

Odd input: a NULL text is empty and yields only the end id; rows that repeat
an id are all written, ordered by text; a NULL id sorts first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.arrays import bucket_count, slices, text_bytes

#: Letters are 1, other visible ASCII characters 2.
_KIND = np.zeros(256, np.uint8)
_KIND[33:127] = 2
_KIND[65:91] = _KIND[97:123] = 1


def _edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, the kind of visible character that ends there, and of the one that begins there."""
    ends, begins = _KIND[data], _KIND[data]
    # Letters from U+00C0 to U+00FF take two bytes; other characters beyond ASCII are left alone.
    latin = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    ends[1:][latin] = begins[:-1][latin] = 1
    return ends, begins


def _word_cuts(data: np.ndarray, bounds: np.ndarray, ends: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Offsets at which texts may be cut without changing their ids, text bounds included."""
    cut = np.zeros(len(data) + 1, bool)
    # A word ends before a mark, and every visible character before a line end.
    cut[1:-1] = ((ends[:-1] == 1) & (begins[1:] == 2)) | ((ends[:-1] > 0) & (data[1:] == 10))
    # One space or line end between two visible characters: the space belongs to the second.
    around = (ends[:-2] > 0) & (begins[2:] > 0)
    cut[1:-2] |= (data[1:-1] == 32) & around
    cut[2:-1] |= (data[1:-1] == 10) & around
    # Near a text's bounds, the neighbours are not all its own.
    for near in (-1, 1):
        cut[np.clip(bounds + near, 0, len(data))] = False
    cut[bounds] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes batches of texts, each distinct word once, with the tokenizer that a file's text describes."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        # A marker's text inside a document is ordinary text, not a marker.
        self.tokenizer.encode_special_tokens = True
        # A token of a byte-level vocabulary has one character for each byte.
        vocabulary = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def _words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(ids of all words, each word's first position in them, each word's number of ids)."""
        data, bounds = text_bytes(words)
        ends, begins = _edges(data)
        # Words that start with a space can stand in one text, which is encoded at once.
        first = bounds[:-1]
        joined = (data[first] == 32) & (begins[np.minimum(first + 1, len(data) - 1)] > 0) & (ends[bounds[1:] - 1] > 0)
        listed, parts, sizes = words.to_pylist(), [], np.zeros(len(words), np.int64)
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        for low in range(0, int(joined.sum()), 20_000):
            some = order[low : min(low + 20_000, int(joined.sum()))]
            text = b"".join([listed[i] for i in some.tolist()]).decode()
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            reached = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum(np.diff(bounds)[some])) + 1
            sizes[some] = np.diff(reached, prepend=0)
            parts.append(ids)
        rest = [listed[i].decode() for i in np.flatnonzero(~joined).tolist()]
        alone = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        sizes[~joined] = list(map(len, alone))
        parts += [np.array(ids, np.uint32) for ids in alone]
        at = np.zeros(len(words), np.int64)
        at[order] = np.cumsum(sizes[order]) - sizes[order]
        return np.concatenate([*parts, np.zeros(0, np.uint32)]), at, sizes

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offset of each text's ids and the end); each text ends with ``end_id``."""
        data, bounds = text_bytes(texts)
        if not len(data):
            return np.full(len(texts), end_id, np.uint32), np.arange(len(texts) + 1)
        cuts = _word_cuts(data, bounds, *_edges(data))
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        coded = words.dictionary_encode()
        flat, at, own = self._words(coded.dictionary)
        which = coded.indices.to_numpy()
        sizes = own[which]
        before = np.concatenate([[0], np.cumsum(sizes)])
        offsets = before[np.searchsorted(cuts, bounds)] + np.arange(len(bounds))
        ids = np.full(offsets[-1], end_id, np.uint32)
        inside = np.ones(len(ids), bool)
        inside[offsets[1:] - 1] = False
        ids[inside] = flat[np.repeat(at[which] - before[:-1], sizes) + np.arange(before[-1])]
        return ids, offsets


def _encode(tokenizer_json: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = Encoder(tokenizer_json), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text", 16 << 20):
            ids, offsets = encoder.encode(batch["text"], end_id)
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.view(np.int32)))
            columns = [pa.array(np.full(len(batch), part, np.int32)), batch["doc_id"], pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)), lists]
            yield pa.record_batch(columns, ["part", "doc_id", "part_start", "n_tokens", "ids"])
            start += int(offsets[-1])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0, key: str = "doc_id", column: str = "text") -> None:
    """Write the token ids of every document to new ORC files in the folder ``path``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(column).alias("text"))
    ordered = rows.repartitionByRange(bucket_count(docs.sparkSession, rows), "doc_id").sortWithinPartitions("doc_id", "text")
    encoded = ordered.mapInArrow(
        _encode(tokenizer_json, end_id), "part int, doc_id bigint, part_start bigint, n_tokens bigint, ids array<int>"
    )
    encoded.write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").option("compression", "zstd").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ``start`` counts the ids of all documents before this one."""
    rows = spark.read.orc(path)
    # One row for each written part.
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "part").select("doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids")


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = batch["ids"].offsets.to_numpy()
        data = memoryview(np.ascontiguousarray(batch["ids"].values.to_numpy().astype("<u4"))).cast("B")
        sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
        yield pa.record_batch([batch["doc_id"], batch["start"], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                              ["doc_id", "start", "n_tokens", "ids_crc32"])


def token_checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of rows that ``read_token_files`` returns.

    The checksum is the unsigned CRC-32 of the ids as little-endian 32-bit integers.
    """
    return tokens.select("doc_id", "start", "ids").mapInArrow(
        _checksums, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
