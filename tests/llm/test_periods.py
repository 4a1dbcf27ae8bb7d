"""Periodic runs against brute-force versions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from logloom.llm.periods import collapse_periodic_runs, find_runs, lyndon_lengths


def _lyndon(word: list[int]) -> list[int]:
    lengths = []
    for i in range(len(word)):
        end = i + 1
        while end < len(word) and word[end:] > word[i:]:
            end += 1
        lengths.append(end - i)
    return lengths


def _runs(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // times + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                inner = words[start : i + period]
                if length >= max(least, times * period) and not any(inner[q:] == inner[:-q] for q in range(1, period)):
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def _repetitive(rng: random.Random, parts: int, letters: int, longest: int) -> list[int]:
    word = []
    for _ in range(parts):
        root = [rng.randrange(letters) for _ in range(rng.randint(1, longest))]
        word += (root * 6)[: rng.randint(1, 6 * len(root))]
    return word


def test_lyndon_words_at_every_position():
    rng = random.Random(1)
    for _ in range(600):
        word = _repetitive(rng, rng.randint(0, 5), rng.randint(1, 4), 6)
        ranks = {letter: i for i, letter in enumerate(sorted(set(word)))}
        word = [ranks[letter] for letter in word]
        assert lyndon_lengths(word) == _lyndon(word)


def test_runs_equal_brute_force():
    rng = random.Random(2)
    for _ in range(400):
        word = _repetitive(rng, rng.randint(0, 6), 3, 9)
        hashes = np.array(word, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        for least, times in ((24, 3), (6, 3), (2, 2), (5, 2)):
            assert [tuple(r) for r in find_runs(hashes, least, times).tolist()] == _runs(word, least, times)


def test_collapsed_texts(spark):
    rng = random.Random(3)
    texts = {1: None, 2: "", 3: " \n ", 4: "na " * 24, 5: "na " * 23, 6: "a b c " * 30_000, 7: "é\tü\r\n" * 12 + "end"}
    for i in range(8, 60):
        texts[i] = "  ".join(f"w{x}" for x in _repetitive(rng, 8, 5, 12))
    rows = [(i, t, "mine") for i, t in [*texts.items(), (4, texts[5])]]
    found = collapse_periodic_runs(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, period STRING")).collect()
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id in (4, 6):
            continue
        words = (texts[r.doc_id] or "").split()
        runs = _runs(words, 24, 3)
        repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r.runs] == runs and r.n_runs == len(runs) and r.n_words == len(words)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in repeats)
        best = min(runs, key=lambda x: (-x[1] / x[2], x[0], x[2]), default=(None,) * 3)
        assert (r.start, r.length, r.period) == best
    assert sorted(r.collapsed for r in found if r.doc_id == 4) == ["na", " ".join(["na"] * 23)]
    [long] = [r for r in found if r.doc_id == 6]
    assert (long.start, long.length, long.period, long.exponent_milli, long.collapsed) == (0, 90_000, 3, 30_000_000, "a b c")
    assert collapse_periodic_runs(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, period STRING").limit(0)).count() == 0
