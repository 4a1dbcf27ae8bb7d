"""Formatted conversations are read back unchanged. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from logloom.llm.chat import conversation_digests, format_conversations, joined, parse_conversation

SCHEMA = "conv_id BIGINT, turn INT, role STRING, text STRING, segments STRING, key STRING"
PIECES = ["###", "#", "</turn>", "</turn>\n", "\\", "\\b", "\\t", "\\h", "\\c", ": ", ":", "\n", " ", "user", "### user: ", "é", "😀", "<", "/turn>", "", "word"]


def _table(spark, rows):
    return spark.createDataFrame([(*r, "mine", "mine") for r in rows], SCHEMA)


def test_plain_turns_stay_as_they_are(spark):
    rows = [(1, 1, "assistant", "Fine: a \\ b # c"), (1, 0, "user", "How are\nyou?")]
    formatted = format_conversations(_table(spark, rows))
    [row] = formatted.select(joined(F.col("segments")).alias("text"), "segments").collect()
    assert row.text == "### user: How are\nyou?</turn>\n### assistant: Fine: a \\ b # c</turn>\n"
    assert [s.text for s in row.segments if s.loss] == ["Fine: a \\ b # c"]


def test_any_text_and_role_is_read_back(spark):
    rng = random.Random(1)
    rows = []
    for conversation in range(300):
        for turn in range(rng.randint(1, 6)):
            role = rng.choice(["user", "assistant", "assistant", "system", "".join(rng.choices(PIECES, k=3))])
            rows.append((conversation, turn, role, "".join(rng.choices(PIECES, k=rng.randint(0, 9)))))
    rows += [(900, 0, None, None), (900, None, "assistant", "last"), (900, 0, "assistant", "x" * 300_000), (900, 0, "user", ""), (900, 0, "user", "")]
    rows.append((None, 3, "user", "no conversation"))
    formatted = format_conversations(_table(spark, rows))
    read = {r.conv_id: r.turns for r in formatted.select("conv_id", parse_conversation(joined(F.col("segments"))).alias("turns")).collect()}
    digests = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    expected: dict = {}
    for conversation, turn, role, text in sorted(rows, key=lambda r: (r[0] or 0, r[1] is None, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(conversation, []).append((role or "", text or ""))
    assert {k: [tuple(t) for t in turns] for k, turns in read.items()} == expected
    for conversation, turns in expected.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        found = digests[conversation]
        assert found.n_turns == len(turns) and found.loss_chars == len(learned)
        assert found.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
        assert found.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()


def test_empty_table_and_broken_text(spark):
    assert conversation_digests(format_conversations(_table(spark, []))).count() == 0
    broken = spark.createDataFrame([("### user: a</turn>\n### user: b",), ("user: a</turn>\n",), ("### user: ###</turn>\n",)], "text STRING")
    read = [r.turns for r in broken.select(parse_conversation(F.col("text")).alias("turns")).collect()]
    assert [[None if t is None else tuple(t) for t in turns] for turns in read] == [[("user", "a"), None], [None], [None]]
