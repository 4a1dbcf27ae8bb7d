"""Sinks and tiers: written tables read back unchanged."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from logloom.session import configure
from logloom.sinks.tiers import IncrementalLogTable, TieredLogTable
from logloom.sources.ndjson import LOG_SCHEMA


@pytest.fixture()
def logs(spark):
    configure(spark)
    # Made-up log rows with awkward text: quotes, commas, CR/LF, blanks, non-ASCII and NULLs.
    rows = [
        (1, "/logs/a/x.log", 1, dt.datetime(2025, 3, 1, 1, 2, 3, 456789), "info", 'say "hi", ok', '{"msg":"a"}'),
        (2, "/logs/a/x.log", 2, None, None, "line1\nline2\r\nend", '{"msg":"b"}'),
        (3, "/logs/b/y.log", 1, dt.datetime(2025, 3, 9), "error", "", '{"msg":""}'),
        (4, "/logs/b/y.log", 2, dt.datetime(2025, 3, 7, 23, 59, 59, 999999), "warn", "  padded  ", '{"msg":"ü"}'),
        (5, "/logs/b/y.log", 3, dt.datetime(2025, 3, 8), "ERROR", "Grüße ☃", '{"msg":"c"}'),
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


def same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_tiers_move_once(logs, scratch, spark):
    t = TieredLogTable(spark, f"{scratch}/tiers")
    t.create(logs)
    t.archive_and_trim(dt.datetime(2025, 3, 8))
    first = sorted((r.id, r.tier) for r in t.tiers().collect())
    t.archive_and_trim(dt.datetime(2025, 3, 8))
    assert sorted((r.id, r.tier) for r in t.tiers().collect()) == first
    assert first == [(1, "archive"), (2, "live"), (3, "live"), (4, "archive"), (5, "live")]


def test_incremental_load(spark, scratch):
    configure(spark)
    # Made-up lines in three files.
    lines = spark.createDataFrame(
        [("/logs/s/b.log", 1, '{"msg":"b1"}'), ("/logs/s/a.log", 1, '{"msg":"a1"}'),
         ("/logs/s/a.log", 2, "junk"), ("/logs/s/a.log", 3, '{"msg":"a3"}'), ("/logs/s/c.log", 1, '{"msg":"c1"}')],
        "path string, line_no bigint, line string",
    )
    t = IncrementalLogTable(spark, f"{scratch}/inc")
    assert t.load(lines.where(F.col("path") == "/logs/s/b.log")) == 1
    assert t.load(lines) == 2
    assert t.load(lines) == 0
    got = sorted((r.id, r.source, r.line_no) for r in t.table().collect())
    assert got == [(1, "/logs/s/b.log", 1), (2, "/logs/s/a.log", 1), (3, "/logs/s/a.log", 3), (4, "/logs/s/c.log", 1)]
