"""Document operators against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import functools
import hashlib
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logloom.llm import passages, similar
from logloom.llm.contamination import find_contamination
from logloom.llm.credentials import find_credentials
from logloom.llm.katz import MOST, Discounts, score_texts
from logloom.llm.language import fit_language_model, identify_languages
from logloom.llm.lines import WORD, delete_repeated_lines
from logloom.llm.mixture import mix_sources
from logloom.llm.passages import delete_repeated_passages
from logloom.llm.similar import similar_documents
from logloom.llm.tokens import read_token_files, token_checksums, write_token_files

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, score STRING"


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Prose with copies, near copies, a shared passage, one long text and odd rows."""
    rng = random.Random(7)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return [rng.choice(vocabulary) for _ in range(n)]

    passage, base = prose(60), prose(200)
    found: dict[int, str | None] = {1: None, 2: "", 3: " \n\t ", 4: "One two", 5: "one TWO", 6: "x " * 300, 7: " ".join(prose(20_000))}
    for i in range(8, 28):
        own = prose(80)
        found[i] = " ".join(own[:40] + passage + own[40:])
    for i in range(28, 68):
        near = list(base)
        for _ in range(rng.randint(0, 7)):
            near[rng.randrange(200)] = rng.choice(vocabulary)
        found[i] = "\n".join(" ".join(near[j : j + 10]) for j in range(0, 200, 10))
    found[68] = found[30]
    return found


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}", "an extra column") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _shingles(text: str | None) -> set:
    words = [w.lower() for w in _words(text)]
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


@pytest.mark.parametrize("small", [False, True])
def test_similar_documents(docs, texts, monkeypatch, small):
    for name in ("CELL", "BLOCK", "POINTS_CELL") if small else ():
        monkeypatch.setattr(similar, name, 4 if name != "POINTS_CELL" else 8)
    sets, group = {i: _shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in texts:
        for j in texts:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in texts}
    assert len(set(group.values())) < len(texts) - 20


def test_guests_of_a_hub_meet_all_members_in_bounded_cells(spark):
    members = spark.range(900).select(F.lit(5).alias("hub"), F.col("id").alias("node"), (F.col("id") % 3 > 0).alias("guest"), F.col("id").alias("label"))
    cells: dict = {}
    for r in similar.meetings(members, 100).collect():
        cells.setdefault(r.cell, set()).add(r.node)
    assert max(map(len, cells.values())) <= 300
    met = {(a, b) for c in cells.values() for a in c if a % 3 for b in c}
    assert len(met) == 600 * 900


def test_repeated_passages(docs, texts):
    seen, expected = {}, {}
    for i in sorted(texts):
        words = _words(texts[i])
        keep = [True] * len(words)
        for a in range(len(words) - 19):
            if seen.setdefault(tuple(words[a : a + 20]), (i, a)) != (i, a):
                keep[a : a + 20] = [False] * 20
        left = b" ".join(w for w, k in zip(words, keep, strict=True) if k)
        expected[i] = (len(words), keep.count(False), hashlib.sha256(left).hexdigest())
    found = delete_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == expected


def _without_repeated_lines(texts: dict[int, str | None]) -> dict:
    """(lines deleted, maximal later copies deleted, text left), judging every run of lines that are not blank."""
    runs, expected = {}, {}
    for i in sorted(texts):
        if texts[i] is None:
            expected[i] = (0, 0, None)
            continue
        lines = texts[i].split("\n")
        solid = [a for a, line in enumerate(lines) if line.strip()]
        copied = []
        for at in range(len(solid)):
            for stop in range(at + 1, len(solid) + 1):
                if runs.setdefault(tuple(lines[a] for a in solid[at:stop]), (i, at)) != (i, at):
                    copied.append((at, stop))
        maximal = [(a, b) for a, b in copied if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in copied)]
        deleted = [(a, b) for a, b in maximal if sum(len(re.findall(WORD, lines[x])) for x in solid[a:b]) >= 3]
        gone = {x for a, b in deleted for x in range(solid[a], solid[b - 1] + 1)}
        expected[i] = (len(gone), len(deleted), "\n".join(line for x, line in enumerate(lines) if x not in gone))
    return expected


def _line_results(spark, rows: dict[int, str | None]) -> dict:
    found = delete_repeated_lines(spark.createDataFrame(list(rows.items()), "doc_id BIGINT, text STRING")).collect()
    return {r.doc_id: (r.n_removed, r.n_runs, r.kept_text) for r in found}


def test_packing_windows_takes_little_more_than_the_text():
    # Words and texts are made up for the test.
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(20_000)]
    texts = [" ".join(rng.choices(words, k=150)) for _ in range(8_000)]
    batch = pa.record_batch([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["doc_id", "text"])
    tracemalloc.start()
    try:
        for _ in passages._pack(20, 64, "doc_id", "text")(iter([batch])):
            pass
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 22 * sum(map(len, texts))


def test_repeated_lines(spark, texts):
    assert _line_results(spark, texts) == _without_repeated_lines(texts)


@pytest.mark.parametrize("seed", [1, 2])
def test_maximal_line_runs_of_any_length(spark, seed):
    """Few different lines, so that copies of many lengths overlap, also within one text."""
    rng = random.Random(seed)
    base = [rng.choice(["a b", "c", "d e f", "", "g"]) for _ in range(60)]
    rows: dict[int, str | None] = {0: "\n".join(base), 1: "c\n" * 37, 2: "c\n" * 37}
    for i in range(3, 16):
        start = rng.randrange(40)
        rows[i] = "\n".join([*base[start : start + rng.randrange(1, 30)], *rng.choices(["a b", "c", "new"], k=4), *base[: rng.randrange(20)]])
    assert _line_results(spark, rows) == _without_repeated_lines(rows)


def test_short_repeated_lines(spark):
    rows = {
        1: "All rights reserved.\nfirst\n\nRead more\nnow\n我们都喜欢读书\n" + "x" * 50, 2: "second\nAll rights reserved.\n\nRead more",
        3: "third\nRead more\n\nnow\n\nend", 4: "fourth\n我们都喜欢读书\n" + "x" * 50, 5: "now\nfirst\n\n",
    }
    found = _line_results(spark, rows)
    kept = {i: text for i, (_, _, text) in found.items()}
    assert kept == {1: rows[1], 2: "second\n\nRead more", 3: "third\n\nend", 4: "fourth", 5: rows[5]}
    assert found == _without_repeated_lines(rows)


def test_token_files_round_trip(docs, texts, scratch):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(docs, f"{scratch}/tokens", file)
    tokenizer, start, expected = tokenizers.Tokenizer.from_file(file), 0, []
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = token_checksums(read_token_files(docs.sparkSession, f"{scratch}/tokens")).collect()
    assert sorted(map(tuple, found)) == expected


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "ei"], "cc": ["ción", "ñas", "que"]}
    rows = [(i, " ".join("".join(rng.choices(parts[n], k=3)) for _ in range(8)), n) for i, n in enumerate(list(parts) * 40)]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", "aa"), (902, "", None)], "doc_id BIGINT, text STRING, lang STRING")
    model = fit_language_model(table.where("doc_id % 3 != 1 or doc_id % 2 = 0"), per_language=30)
    found = {r.doc_id: r for r in identify_languages(table, model).collect()}
    assert [found[i].lang_pred for i, _, _ in rows] == [n for _, _, n in rows]
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3


def test_contamination(docs, texts, spark):
    inside = " ".join(texts[7].split()[9_000:9_030])
    items = {1: inside, 2: inside + " something else that is not there at all " * 3, 3: None, 4: "", 5: "one two", 6: " ".join(texts[8].split()[45:51])}
    benchmark = spark.createDataFrame(list(items.items()), "item_id BIGINT, text STRING")
    sets = {i: _shingles(t) for i, t in items.items() if _shingles(t)}
    expected = {d: [i for i, s in sets.items() if 100 * len(s & _shingles(t)) >= 80 * len(s)] for d, t in texts.items()}
    assert {r.doc_id: r.item_ids for r in find_contamination(docs, benchmark).collect()} == expected
    assert expected[7] == [1] and expected[4] == [5] and len(expected[20]) == 1


@pytest.mark.parametrize("order", [2, 3, 4])
def test_probabilities_of_texts(docs, texts, order):
    """Scores equal a recursive word-by-word evaluation, whose probabilities after each context sum to one."""
    tokens = {i: [b"begin mark", *(w.lower() for w in _words(t)), b"end mark"] for i, t in texts.items()}
    counts = [Counter() for _ in range(order + 1)]
    for i in texts:
        for n in range(1, order + 1) if i % 4 else []:
            counts[n].update(tuple(tokens[i][a : a + n]) for a in range(n == 1, len(tokens[i]) - n + 1))
    words, total = counts[1], sum(counts[1].values())
    kept, contexts, after = {}, Counter(), {}
    for n in range(1, order + 1):
        lost = Discounts([sum(c == r for c in counts[n].values()) for r in range(1, MOST + 2)])
        for gram, c in counts[n].items():
            kept[gram] = float(lost.kept(np.array(c)))
            contexts[gram[:-1]] += c
            after.setdefault(gram[:-1], []).append(gram[-1])
    unseen = 1 - sum(kept[w] for w in words) / total

    @functools.cache
    def alpha(context: tuple) -> float:
        if context not in after:
            return 1.0
        seen = sum(kept[*context, w] for w in after[context]) / contexts[context]
        return (1 - seen) / (1 - sum(chance(context[1:], w) for w in after[context]))

    def chance(context: tuple, word: bytes) -> float:
        if (*context, word) in kept:
            return kept[*context, word] / contexts[context]
        return alpha(context) * chance(context[1:], word) if context else unseen

    for context in [c for c in after if len(c) == order - 1][:20]:
        everything = sum(chance(context, w) for (w,) in words) + chance(context, b"never seen")
        assert everything == pytest.approx(1) and alpha(context) > 0
    for r in score_texts(docs, F.col("doc_id") % 4 != 0, order=order).collect():
        own = tokens[r.doc_id]
        score = sum(math.log10(chance(tuple(own[max(0, a - order + 1) : a]), own[a])) for a in range(1, len(own)))
        base = sum(math.log10((words[w,] + 1) / (total + len(words) + 1)) for w in own[1:])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own) - 1, sum((w,) in words for w in own[1:]), total)
        assert (r.score, r.base_score) == (pytest.approx(score), pytest.approx(base))


def test_credentials(spark):
    if not os.path.exists(ranks := os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")):
        pytest.skip("no vocabulary")
    # Made-up credentials.
    rows = {
        1: 'é PassWord = "hunter2hunter" token: abc', 2: "AKIA" + "Z9" * 8 + " AKIASHORT", 3: "id " + "0123456789abcdef" * 2,
        4: "key xQ7vK2pLz9TfW4rJ8mYb3NcD6 end", 5: "123e4567-e89b-42d3-a456-426614174000", 6: None, 7: "internationalization-of-documents",
        8: "key qzxvkjwpfhgbqzdtxkvw end",
    }
    found = {r.doc_id: r for r in find_credentials(spark.createDataFrame(list(rows.items()), "doc_id BIGINT, text STRING"), ranks).collect()}
    assert {i: r.spans for i, r in found.items()} == {
        1: "assign:2:27", 2: "access:0:20", 3: "hex:3:35", 4: "random:4:29", 5: "", 6: "", 7: "", 8: "random:4:24",
    }
    assert found[1].base_sha256 == hashlib.sha256(b"assign:2:27").hexdigest()


def test_mixture_spends_the_budget_by_weight(spark):
    rows = [(i, "w " * 10, "big" if i < 3000 else "small" if i < 3100 else None) for i in range(3200)] + [(None, None, "big")]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, source STRING")
    mixed = mix_sources(table, {"source": F.col("source")}, {("big",): 2}, budget=12_000, max_epochs=2)
    spent = {r.source: (r.t, r.e) for r in mixed.groupBy("source").agg(F.sum("n_tokens").alias("t"), F.max("epoch").alias("e")).collect()}
    # The small sources fill up at two epochs; the large one gets what they leave.
    assert spent == {"big": (8_000, 1), "small": (2_000, 2), None: (2_000, 2)}


@pytest.mark.parametrize("run", [
    similar_documents, delete_repeated_passages, delete_repeated_lines, lambda d: score_texts(d, F.lit(True)),
    lambda d: mix_sources(d, {"lang": F.col("lang")}, {}), lambda d: find_contamination(d, d.select(F.col("doc_id").alias("item_id"), "text")),
    lambda d: identify_languages(d, fit_language_model(d)),
])
def test_empty_table(docs, run):
    assert run(docs.limit(0)).collect() == []


def test_null_and_repeated_ids(spark, texts):
    rows = [(1, texts[30]), (1, texts[30]), (None, texts[30]), (2, f"{texts[30]} end")]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    assert sorted(r.component_id or 0 for r in similar_documents(table).collect()) == [0, 1, 1, 1]
    passages = {(r.doc_id, r.n_removed > 0) for r in delete_repeated_passages(table).collect()}
    assert passages == {(1, False), (None, False), (2, True)}
    # The text under no id sorts first; each row of the repeated id is the same later copy of it.
    lines = {(r.doc_id, r.n_lines, r.n_removed, r.n_runs) for r in delete_repeated_lines(table).collect()}
    assert lines == {(None, 20, 0, 0), (1, 20, 20, 1), (2, 20, 19, 1)}


def test_passages_of_texts_under_one_id(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(30)) for name in "ab")
    rows = [(5, first), (5, second), (5, f"{second} end"), (7, first)]
    found = delete_repeated_passages(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    removed = sorted((r.doc_id, r.n_words, r.n_removed) for r in found)
    # Only one of the two texts that share a passage loses it, and the text of its own loses nothing.
    assert removed in ([(5, 30, 0), (5, 30, 0), (5, 31, 30), (7, 30, 30)], [(5, 30, 0), (5, 30, 30), (5, 31, 0), (7, 30, 30)])


def test_mixture_keeps_columns_of_any_name(spark):
    names = ["id", "rest", "bins", "whole", "cut", "last_bin", "room", "row", "tokens"]
    rows = [(i, "a b c", "en", "web", *[f"{n}{i}" for n in names]) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, " + ", ".join(f"{n} STRING" for n in names))
    mixed = mix_sources(table, {"source": F.col("source")}, {})
    assert sorted(tuple(r)[: len(rows[0])] for r in mixed.collect()) == rows
