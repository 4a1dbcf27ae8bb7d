"""Delete passages that repeat an earlier text, word for word.

A window is ``window`` consecutive words of one document. A word goes when a
window that covers it also starts earlier: in a document with a smaller id,
or earlier in the same document. Windows are judged on the input, so the
result does not depend on the order of deletion.

Windows are compared by super-k-mer partitioning. Each window has a
minimiser, the smallest hash among its short word runs. Consecutive windows
with the same minimiser travel as one packed string to the bucket that the
minimiser names, so equal windows always meet and most words travel about
three times instead of twenty. Inside a bucket, sorting the window hashes
(two of 64 bits) finds those that occur more than once. Strings that repeat
within one input batch are sent once, so a passage that a third of all
documents share does not swell its bucket.

Words are runs of characters other than ASCII white space, compared as they
are. Odd input: a NULL text has no words; texts shorter than a window stay
whole; rows that repeat an id and a text count as one document, whose copies
are all kept; rows that repeat an id with another text are documents of their
own; a NULL id is never compared and its text stays.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import Words, bucket_count, mix, sequences, slices, text_bytes, word_bytes

#: Words in the runs whose smallest hash is a window's minimiser.
MINIMISER_WORDS = 5

_PACKED = "bucket int, strings binary, lengths binary, docs binary, versions binary, starts binary, repeats binary"
_REPEAT = np.dtype([("doc", "<i8"), ("version", "<u4"), ("start", "<i4"), ("stop", "<i4")])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def _runs(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, end word, minimiser) of each super-k-mer; words count from the first text's first."""
    short = min(MINIMISER_WORDS, window)
    count = len(words) - window + 1
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    least = _smallest(sequences(words.hashes, short), window - short + 1)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = text[:count] == text[window - 1 :]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (text[1:count] != text[: count - 1])
    begins = np.flatnonzero(new)
    last = whole.copy()
    last[:-1] &= new[1:] | ~whole[1:]
    return text[begins], begins, np.flatnonzero(last) + window, least[begins]


def _pack(window: int, buckets: int, key: str, column: str):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=1)
        for batch in slices(batches, column, 8 << 20):
            batch = batch.filter(pc.is_valid(batch[key]))
            # Texts under one id are told apart by a checksum.
            versions = pa.array([zlib.crc32(t.as_buffer()) if t.is_valid else 0 for t in batch[column].cast(pa.binary())], pa.uint32())
            batch = pa.record_batch([batch[key], batch[column], versions], [key, column, "__version"])
            batch = batch.take(pc.sort_indices(batch, [(key, "ascending"), ("__version", "ascending")]))
            data, bounds = text_bytes(batch[column])
            words = Words(data, bounds)
            text, begins, ends, least = _runs(words, window)
            if not len(text):
                continue
            # The words joined by one space each, so that equal windows are equal strings.
            sizes = words.ends - words.starts + 1
            at = np.concatenate([[0], np.cumsum(sizes)])
            solid = np.ones(at[-1], bool)
            solid[at[1:] - 1] = False
            joined = np.full(at[-1], 32, np.uint8)
            joined[solid] = word_bytes(data)
            line = joined.tobytes()
            del joined, solid
            docs, versions = (batch[n].to_numpy(zero_copy_only=False)[text] for n in (key, "__version"))
            starts = begins - words.first[text]
            spans = list(zip(at[begins].tolist(), (at[ends] - 1).tolist(), strict=True))
            seen: dict[bytes, int] = {}
            first = np.fromiter((seen.setdefault(line[a:b], i) for i, (a, b) in enumerate(spans)), np.int64, len(spans))
            fresh = first == np.arange(len(first))
            again = ~fresh & ((docs != docs[first]) | (versions != versions[first]) | (starts != starts[first]))
            repeats = np.zeros(int(again.sum()), _REPEAT)
            repeats["doc"], repeats["version"], repeats["start"] = docs[again], versions[again], starts[again]
            repeats["stop"] = repeats["start"] + (ends - begins)[again]
            # What is already known to repeat only passes through, dealt by document.
            passing = (mix(repeats["doc"].astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            target = (mix(least) % np.uint64(buckets)).astype(np.int64)
            kept = np.flatnonzero(fresh)
            kept = kept[np.argsort(target[kept], kind="stable")]
            cuts = np.searchsorted(target[kept], np.arange(buckets + 1))
            order = np.argsort(passing, kind="stable")
            marks = np.searchsorted(passing[order], np.arange(buckets + 1))
            rows = []
            for bucket in np.flatnonzero((np.diff(cuts) > 0) | (np.diff(marks) > 0)).tolist():
                own, known = kept[cuts[bucket] : cuts[bucket + 1]], order[marks[bucket] : marks[bucket + 1]]
                strings = [line[slice(*spans[i])] for i in own.tolist()]
                rows.append((
                    bucket, squeeze.compress(b"".join(strings)),
                    np.fromiter(map(len, strings), np.int32, len(strings)).tobytes(),
                    docs[own].astype(np.int64).tobytes(), versions[own].tobytes(), starts[own].astype(np.int32).tobytes(),
                    repeats[known].tobytes(),
                ))
            if rows:
                types = [pa.int32()] + [pa.binary()] * 6
                names = ["bucket", "strings", "lengths", "docs", "versions", "starts", "repeats"]
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return pack


def _find(window: int, key: str):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand, parts, known = zstandard.ZstdDecompressor(), [], []
        for batch in batches:
            for row in batch.to_pylist():
                known.append(np.frombuffer(row["repeats"], _REPEAT))
                lengths = np.frombuffer(row["lengths"], np.int32)
                if not len(lengths):
                    continue
                data = np.frombuffer(expand.decompress(row["strings"]), np.uint8)
                words = Words(data, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))
                counts = np.diff(words.first) - window + 1
                which = np.repeat(np.arange(len(counts)), counts)
                place = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = words.first[which] + place
                found = np.empty(len(which), [("a", "<u8"), ("b", "<u8"), ("doc", "<i8"), ("version", "<u4"), ("start", "<i4")])
                found["a"] = sequences(words.hashes, window)[at]
                found["b"] = sequences(words.hashes ^ np.uint64(0x5851F42D4C957F2D), window)[at]
                found["doc"] = np.frombuffer(row["docs"], np.int64)[which]
                found["version"] = np.frombuffer(row["versions"], np.uint32)[which]
                found["start"] = np.frombuffer(row["starts"], np.int32)[which] + place
                parts.append(found)
        if parts:
            known.append(_later(parts, window))
        if known:
            yield from _rows(np.concatenate(known), key)

    return find


def _later(parts: list[np.ndarray], window: int) -> np.ndarray:
    """The windows that also start earlier, as word ranges."""
    ranked = np.sort(np.concatenate([p["a"] for p in parts]))
    twice = np.unique(ranked[1:][ranked[1:] == ranked[:-1]])
    del ranked
    chosen = []
    for part in parts:
        if len(twice):
            at = np.searchsorted(twice, part["a"])
            chosen.append(part[twice[np.minimum(at, len(twice) - 1)] == part["a"]])
    if not chosen:
        return np.zeros(0, _REPEAT)
    rows = np.concatenate(chosen)
    rows = rows[np.lexsort((rows["start"], rows["version"], rows["doc"], rows["b"], rows["a"]))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows["a"][1:] != rows["a"][:-1]) | (rows["b"][1:] != rows["b"][:-1])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    place = rows[["doc", "version", "start"]]
    rows = rows[place != place[first]]
    out = np.zeros(len(rows), _REPEAT)
    out["doc"], out["version"], out["start"], out["stop"] = rows["doc"], rows["version"], rows["start"], rows["start"] + window
    return out


def _rows(ranges: np.ndarray, key: str) -> Iterator[pa.RecordBatch]:
    """One row for each document: its ranges, overlapping ones joined."""
    ranges = ranges[np.lexsort((ranges["start"], ranges["version"], ranges["doc"]))]
    if not len(ranges):
        return
    other = np.ones(len(ranges), bool)
    other[1:] = (ranges["doc"][1:] != ranges["doc"][:-1]) | (ranges["version"][1:] != ranges["version"][:-1])
    # Ends rise with starts within a document once the largest so far is carried on.
    group = np.cumsum(other)
    reach = np.maximum.accumulate(ranges["stop"].astype(np.int64) + (group << 33)) - (group << 33)
    new = other.copy()
    new[1:] |= ranges["start"][1:] > reach[:-1]
    begins = np.flatnonzero(new)
    ends = np.append(begins[1:], len(ranges)) - 1
    pairs = np.stack([ranges["start"][begins], reach[ends].astype(np.int32)], 1)
    docs, versions = ranges["doc"][begins], ranges["version"][begins].astype(np.int64)
    cuts = np.append(np.flatnonzero(other[begins]), len(docs))
    for low in range(0, len(cuts) - 1, 20_000):
        some = cuts[low : low + 20_001]
        blobs = [pairs[a:b].tobytes() for a, b in zip(some[:-1].tolist(), some[1:].tolist(), strict=True)]
        yield pa.record_batch([pa.array(docs[some[:-1]]), pa.array(versions[some[:-1]]), pa.array(blobs, pa.binary())], [key, "version", "ranges"])


def repeated_ranges(docs: DataFrame, key: str = "doc_id", column: str = "text", window: int = 20) -> DataFrame:
    """(key, version, ranges): word ranges [start, stop) that repeat an earlier text, as pairs of int32.

    ``version`` is the text's crc32. A document has one row for each bucket that found something; ranges of
    different rows may overlap.
    """
    rows = docs.select(F.col(key).cast("bigint").alias(key), column)
    buckets = bucket_count(docs.sparkSession, rows, column)
    packed = rows.mapInArrow(_pack(window, buckets, key, column), _PACKED)
    dealt = packed.repartitionById(buckets, "bucket")
    return dealt.mapInArrow(_find(window, key), f"{key} bigint, version bigint, ranges binary")


def _delete(column: str, names: list[str]):
    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, column):
            data, bounds = text_bytes(batch[column])
            words = Words(data, bounds)
            line, kept, removed, digests = data.tobytes(), [], [], []
            found = batch["ranges"].to_pylist()
            for i, (low, high) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                keep = np.ones(high - low, bool)
                for start, stop in np.frombuffer(b"".join(found[i] or []), np.int32).reshape(-1, 2).tolist():
                    keep[start:stop] = False
                if keep.all():
                    left = b" ".join(line[bounds[i] : bounds[i + 1]].split())
                else:
                    at = low + np.flatnonzero(keep)
                    left = b" ".join([line[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
                kept.append(left)
                removed.append(int(len(keep) - keep.sum()))
                digests.append(hashlib.sha256(left).hexdigest())
            columns = [batch[n] for n in names] + [
                pa.array(np.diff(words.first).astype(np.int64)), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digests, pa.string()),
            ]
            yield pa.record_batch(columns, [*names, "n_words", "n_removed", "kept_text", "kept_sha256"])

    return delete


def delete_repeated_passages(docs: DataFrame, key: str = "doc_id", column: str = "text", window: int = 20) -> DataFrame:
    """(key, n_words, n_removed, kept_text, kept_sha256) for every document.

    ``kept_text`` is the words that stay, joined by one space; the digest is
    that of its UTF-8 bytes.
    """
    ranges = repeated_ranges(docs, key, column, window).groupBy(key, "version").agg(F.collect_list("ranges").alias("ranges"))
    version = F.coalesce(F.crc32(F.col(column).cast("binary")), F.lit(0)).alias("version")
    rows = docs.select(F.col(key).cast("bigint").alias(key), column, version).join(ranges, [key, "version"], "left").drop("version")
    schema = f"{key} bigint, n_words bigint, n_removed bigint, kept_text string, kept_sha256 string"
    return rows.mapInArrow(_delete(column, [key]), schema)
