"""Find stretches of words that repeat with a period, and cut them to one period.

A run is a stretch of words in which words one period apart are equal, which
no neighbouring word extends. By the runs theorem, the Lyndon word that starts
at some word of a run, under an order of the words or its reverse, is exactly
one period long. So each text is grouped as in the first phase of Baier's
suffix sorter, which yields the longest Lyndon word at every position, once
for each order. Every Lyndon word found is then extended to both sides by
longest common extensions, and what is long enough is a run.

Runs of the asked length repeat short word sequences within the text, so
stretches without such repeats are set aside before grouping. A text is
processed whole, in the task that holds it, with a few arrays per word.

Odd input: a NULL or empty text has no words and no runs; rows that repeat an
id are each returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import Words, sequences, slices, text_bytes

#: Two primes below 2^31; word sequences are equal if their hashes agree for both.
_PRIMES = (2_147_483_647, 2_147_483_629)
_BASES = (1_000_003, 998_244_353)


def lyndon_lengths(word: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position of ``word``, whose letters are 0, 1, 2, ...

    Positions are kept in groups that start with the same Lyndon word. Groups
    are taken from the highest to the lowest; each position of a group then
    lengthens the word of the nearest position before it that is still waiting.
    """
    size = max(word, default=-1) + 1
    length, below, above = [1] * size, list(range(-1, size - 1)), list(range(1, size + 1))
    members: list[list[int]] = [[] for _ in range(size)]
    for i, letter in enumerate(word):
        members[letter].append(i)
    group, found = list(word), [0] * len(word)
    # Leads to the nearest position before i that is still waiting, or to -1.
    before = list(range(-1, len(word) - 1))

    def raise_above(old: int, step: int, moved: list[int]) -> None:
        """Put positions that leave ``old`` into a new group right above it."""
        new = len(length)
        length.append(length[old] + step)
        members.append(moved)
        below.append(old)
        above.append(above[old])
        below[above[old]] = new
        above[old] = new
        for at in moved:
            group[at] = new

    top = size - 1
    while top >= 0:
        step = length[top]
        # Positions that have left the group are still listed in it.
        own = [i for i in members[top] if group[i] == top]
        for i in own:
            found[i] = step
        pointed: dict[int, int] = {}
        for i in own:
            at = before[i]
            while at >= 0 and found[at]:
                at = before[at]
            while i != at:
                before[i], i = at, before[i]
            if at >= 0:
                pointed[at] = pointed.get(at, 0) + 1
        if len(pointed) == 1:
            [(at, times)] = pointed.items()
            raise_above(group[at], times * step, [at])
        elif pointed:
            moves: dict[tuple[int, int], list[int]] = {}
            for at, times in pointed.items():
                moves.setdefault((times, group[at]), []).append(at)
            # A word that is followed more often sorts higher, so its new group is put in first.
            for times, old in sorted(moves, reverse=True):
                raise_above(old, times * step, moves[times, old])
        members[top] = []
        top = below[top]
    return found


class Extensions:
    """Longest common extensions of pairs of positions, by hashes of prefixes."""

    def __init__(self, letters: np.ndarray) -> None:
        self.size, self.tables = len(letters), []
        for prime, base in zip(_PRIMES, _BASES, strict=True):
            powers = np.ones(self.size + 1, np.int64)
            filled, factor = 1, base
            while filled <= self.size:
                take = min(filled, self.size + 1 - filled)
                powers[filled : filled + take] = powers[:take] * factor % prime
                filled, factor = filled + take, factor * factor % prime
            sums = np.zeros(self.size + 1, np.int64)
            # Each term is below 2^31, so the sum of a whole text fits 64 bits.
            np.cumsum((letters + 1) * powers[:-1] % prime, out=sums[1:])
            self.tables.append((prime, powers, sums % prime))

    def equal(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``a`` and from ``b`` (behind ``a``) are equal for ``length`` words."""
        same = np.ones(len(a), bool)
        for prime, powers, sums in self.tables:
            first = (sums[a + length] - sums[a]) % prime * powers[b - a] % prime
            same &= first == (sums[b + length] - sums[b]) % prime
        return same

    def right(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words from ``a`` on equal those from ``b`` on."""
        return self._longest(self.size - b, lambda n: self.equal(a, b, n))

    def left(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words before ``a`` equal those before ``b``."""
        return self._longest(a, lambda n: self.equal(a - n, b - n, n))

    @staticmethod
    def _longest(most: np.ndarray, fits) -> np.ndarray:
        low, high = np.zeros(len(most), np.int64), most.astype(np.int64)
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = fits(middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        return low


def _runs_of(letters: np.ndarray, least: int, times: int) -> np.ndarray:
    """(start, length, period) of every run of one stretch."""
    ranks = np.unique(letters, return_inverse=True)[1].astype(np.int64)
    extensions, found = Extensions(ranks), []
    for order in (ranks, ranks.max() - ranks):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        start = np.flatnonzero(np.arange(len(ranks)) + period < len(ranks))
        period = period[start]
        # Nearly all Lyndon words end the matter with their first letter.
        some = ranks[start] == ranks[start + period]
        start, period = start[some], period[some]
        right, left = extensions.right(start, start + period), extensions.left(start, start + period)
        found.append(np.stack([start - left, left + right + period, period], 1))
    runs = np.unique(np.concatenate(found), axis=0)
    return runs[runs[:, 1] >= np.maximum(least, times * runs[:, 2])]


def _stretches(hashes: np.ndarray, least: int, times: int) -> list[tuple[int, int]]:
    """Stretches (start, end) of words outside of which no run lies."""
    # A sequence of so many words in a run lies in it a second time, one period on or back.
    gram = min(max(least, times * q) - 2 * q for q in range(1, least + 1))
    if len(hashes) < least:
        return []
    if gram < 1:
        return [(0, len(hashes))]
    grams = sequences(hashes, gram)
    order = np.argsort(grams, kind="stable")
    gap = np.where(grams[order][1:] == grams[order][:-1], np.diff(order), len(hashes))
    nearest = np.full(len(grams), len(hashes))
    nearest[order[1:]] = gap
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gap)
    inside = np.zeros(len(grams) + 2, bool)
    inside[1:-1] = nearest < len(hashes)
    while True:
        edges = np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2)
        length = edges[:, 1] - edges[:, 0] + gram - 1
        # The period is no shorter than the nearest repeat, and the stretch no shorter than its periods.
        room = np.where(length >= least, length, 0) // times
        fits = nearest[inside[1:-1]] <= np.repeat(room, edges[:, 1] - edges[:, 0])
        if fits.all():
            return [(low, high + gram - 1) for low, high in edges.tolist()]
        inside[np.flatnonzero(inside)[~fits]] = False


def find_runs(hashes: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """(start, length, period) of every run with ``least`` words and ``times`` periods or more, by start and period."""
    found = [np.zeros((0, 3), np.int64)]
    for low, high in _stretches(hashes, least, times):
        found.append(_runs_of(hashes[low:high], least, times) + [low, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _greatest(runs: np.ndarray) -> list[int] | None:
    """The run with the most periods; the first of equal ones."""
    best = None
    for start, length, period in runs.tolist():
        if best is None or length * best[2] > best[1] * period:
            best = [start, length, period]
    return best


def _collapse(least: int, times: int):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, bounds = text_bytes(batch["text"])
            words = Words(data, bounds)
            rows = []
            for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                runs = find_runs(words.hashes[low:high], least, times)
                edges = np.zeros(high - low + 1, np.int64)
                np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
                np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0) + low
                text = b" ".join(data[a:b].tobytes() for a, b in zip(words.starts[kept].tolist(), words.ends[kept].tolist(), strict=True))
                start, length, period = _greatest(runs) or [None] * 3
                rows.append({
                    "key": None, "n_words": high - low, "n_runs": len(runs), "start": start, "length": length, "period": period,
                    "runs": [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()],
                    "runs_sha256": hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs.tolist()).encode()).hexdigest(),
                    "collapsed": text.decode(),
                })
            out = pa.RecordBatch.from_pylist(rows, _SCHEMA)
            yield out.set_column(0, "key", batch["key"])

    return collapse


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SCHEMA = pa.schema([
    ("key", pa.int64()), ("n_words", pa.int64()), ("n_runs", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64()),
    ("runs", pa.list_(_RUN)), ("runs_sha256", pa.string()), ("collapsed", pa.string()),
])


def collapse_periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 24, times: int = 3) -> DataFrame:
    """(key, n_words, n_runs, start, length, period, exponent_milli, runs, runs_sha256, collapsed) for every row.

    ``start``, ``length`` and ``period`` describe the run with the most periods
    (the first of equal ones; NULL without a run), counted in words from 0.
    ``collapsed`` is the text without the words that some run repeats after
    its first period, joined by single spaces.
    """
    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    schema = (
        "key bigint, n_words bigint, n_runs bigint, start bigint, length bigint, period bigint, "
        "runs array<struct<start: bigint, length: bigint, period: bigint>>, runs_sha256 string, collapsed string"
    )
    found = rows.mapInArrow(_collapse(least, times), schema)
    return found.select(
        F.col("key").alias(key), "n_words", "n_runs", "start", "length", "period",
        F.expr("(1000 * length) div period").alias("exponent_milli"), "runs", "runs_sha256", "collapsed",
    )
