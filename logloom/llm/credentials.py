"""Find credentials in texts: known forms, and random strings that a tokenizer exposes.

Three forms are found by pattern: ``assign`` (a name such as ``password`` or
``api_key`` with a value of six or more characters), ``access`` (an access
key id: ``AKIA`` and upper-case letters or digits, 20 or more characters) and
``hex`` (24 or more lower-case hexadecimal digits). For each form, matches
are leftmost and do not overlap; those that are too short are dropped.

A fourth kind, ``random``, uses token efficiency. A vocabulary learnt from
text packs several characters of a word, path or name into one token, but few
characters of a random string. A long unbroken string with a low ratio of
characters to tokens is reported, unless it is a digest or an identifier of a
known form, a number, or overlaps a span found by pattern.

Spans are ``kind:start:end`` in code points, the end exclusive. Odd input: a
NULL or empty text has no spans; every row is judged by itself.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import slices

#: How the byte-level vocabulary splits a text before it is encoded.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SCHEMA = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_random bigint"

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: UUIDs, digests of the usual lengths, and numbers.
_KNOWN = re.compile(
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|[0-9a-fA-F]{32}|[0-9a-fA-F]{40}|[0-9a-fA-F]{56}|[0-9a-fA-F]{64}"
    r"|[0-9a-fA-F]{96}|[0-9a-fA-F]{128}|[0-9+/_=-]+"
)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, index of the kind, end) of the three forms, in order."""
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)] if "AKIA" in text else []
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def random_spans(text: str, encoding, taken: list[tuple[int, int, int]], ratio: float) -> list[tuple[int, int, int]]:
    """Long strings with at most ``ratio`` characters a token, outside the spans in ``taken``."""
    found = []
    for match in _LONG.finditer(text):
        start, end = match.span()
        if _KNOWN.fullmatch(match[0]) or any(a < end and start < b for a, _, b in taken):
            continue
        if end - start <= ratio * len(encoding.encode_ordinary(match[0])):
            found.append((start, 3, end))
    return found


def _join(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def _scan(ranks: bytes, ratio: float):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})
        for batch in slices(batches, "text"):
            rows = []
            for text in batch["text"].to_pylist():
                base = pattern_spans(text) if text else []
                every = sorted(base + random_spans(text, encoding, base, ratio)) if text else []
                counts = [sum(kind == k for _, kind, _ in base) for k in range(3)]
                rows.append((*counts, hashlib.sha256(_join(base).encode()).hexdigest(), _join(every), len(every) - len(base)))
            types = [pa.int64()] * 3 + [pa.string()] * 2 + [pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.record_batch([batch["doc_id"], *columns], [f.split()[0] for f in _SCHEMA.split(", ")])

    return scan


def find_credentials(docs: DataFrame, ranks_file: str, key: str = "doc_id", column: str = "text", ratio: float = 1.9) -> DataFrame:
    """(key, n_assign, n_access, n_hex, base_sha256, spans, n_random) for every row.

    ``ranks_file`` is a ``.tiktoken`` vocabulary. ``base_sha256`` is the digest
    of the spans found by pattern; ``spans`` lists all spans.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.col(column).alias("text"))
    return rows.mapInArrow(_scan(ranks, ratio), _SCHEMA).withColumnRenamed("doc_id", key)
