"""Ingest: validation, core fields, dense ids and quarantine, checked against the Python model."""

from __future__ import annotations

import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from logloom.operators.ids import assign_ids
from logloom.sources import ndjson
from logloom.session import configure

from .conftest import data_dir
from .model import build_log


def _rows(path):
    con = duckdb.connect()
    return con.execute(f"select path, line_no, line from '{path}/log_lines.parquet'").fetchall()


def _mappings(path):
    con = duckdb.connect()
    return con.execute(f"select service, ts_key, level_key, msg_key from '{path}/field_mappings.parquet'").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_matches_model(spark, scratch, scale):
    folder = data_dir(scale)
    expected_logs, expected_bad = build_log(_rows(folder), _mappings(folder))
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    result = ndjson.ingest_log_lines(
        spark, lines, f"{scratch}/logs", f"{scratch}/quarantine",
        field_mappings=spark.read.parquet(f"{folder}/field_mappings.parquet"),
    )
    got = sorted(tuple(r) for r in result.logs.select("id", "source", "line_no", "timestamp", "level", "message", "raw").collect())
    assert len(got) == len(expected_logs)
    mismatches = [(g, e) for g, e in zip(got, expected_logs) if g != e]
    assert not mismatches[:5]
    bad = sorted(tuple(r) for r in result.quarantine.collect())
    assert bad == sorted(expected_bad)


def test_edge_lines(spark):
    configure(spark)
    # Made-up lines for the test, one per edge case.
    rows = [
        ("/logs/a/h.log", 1, '{"ts":"2025-03-01T10:00:00.123456789Z","level":"INFO","msg":"x"}\r'),
        ("/logs/a/h.log", 2, "   "),
        ("/logs/a/h.log", 3, '{"ts":"2025-03-01T12:00:00+02:00","level":"warn","msg":404}'),
        ("/logs/a/h.log", 4, '{"msg":"a"} trailing'),
        ("/logs/a/h.log", 5, "[1, 2]"),
        ("/logs/a/h.log", 6, "plain text"),
        ("/logs/a/h.log", 7, '{"msg":"dup","msg":"last","ts":null}'),
        ("/logs/a/h.log", 8, '{"ts":"2025-03-01T10:00:00","level":null}'),
        ("/logs/a/h.log", 9, '{"unterminated": "'),
        ("/logs/a/h.log", 10, "null"),
        ("/logs/a/h.log", 11, '{"a":1}, {"b":2}'),
        ("/logs/a/h.log", 12, '{"a":1}}'),
        ("/logs/b/h.log", 1, '\t{"time":"2025-03-02T00:00:00Z","severity":"E","message":"m","msg":"ignored"}  '),
    ]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    mappings = [ndjson.FieldMapping("b", "time", "severity", "message")]
    classified = {(r.source, r.line_no): r for r in ndjson.classify_lines(lines, mappings).collect()}
    assert (("/logs/a/h.log", 2)) not in classified
    assert classified[("/logs/a/h.log", 4)].reason == "trailing_text"
    assert classified[("/logs/a/h.log", 5)].reason == "not_object"
    assert classified[("/logs/a/h.log", 6)].reason == "not_json"
    assert classified[("/logs/a/h.log", 9)].reason == "not_json"
    assert classified[("/logs/a/h.log", 10)].reason == "not_object"
    assert classified[("/logs/a/h.log", 11)].reason == "trailing_text"
    assert classified[("/logs/a/h.log", 12)].reason == "trailing_text"
    first = classified[("/logs/a/h.log", 1)]
    assert first.reason is None and str(first.timestamp) == "2025-03-01 10:00:00.123456" and first.level == "INFO"
    third = classified[("/logs/a/h.log", 3)]
    assert str(third.timestamp) == "2025-03-01 10:00:00" and third.message == "404"
    dup = classified[("/logs/a/h.log", 7)]
    assert dup.message == "last" and dup.timestamp is None
    assert classified[("/logs/a/h.log", 8)].timestamp is None
    mapped = classified[("/logs/b/h.log", 1)]
    assert (mapped.level, mapped.message) == ("E", "m")
    assert mapped.raw.startswith("{") and mapped.raw.endswith("}")


def test_ids_do_not_depend_on_splits(spark):
    configure(spark)
    rows = [(f"/logs/s/{f}.log", n) for f in ("b", "a", "c") for n in range(1, 400) if n % 7]
    df = spark.createDataFrame(rows, "source string, line_no bigint")
    expected = {k: i + 1 for i, k in enumerate(sorted(rows))}
    for parts, block in ((1, 1 << 20), (7, 16), (13, 5)):
        got = assign_ids(df.repartition(parts), block_size=block).collect()
        assert {(r.source, r.line_no): r.id for r in got} == expected


def test_ids_continue_from_start(spark):
    df = spark.createDataFrame([("/x", 3), ("/x", 1)], "source string, line_no bigint")
    got = sorted((r.line_no, r.id) for r in assign_ids(df, start=100).collect())
    assert got == [(1, 101), (3, 102)]


def test_no_input_fails(spark, scratch):
    empty = spark.createDataFrame([], "path string, line_no bigint, line string")
    with pytest.raises(ValueError):
        ndjson.ingest_log_lines(spark, empty, f"{scratch}/l", f"{scratch}/q")


def test_text_files_get_line_numbers(spark, scratch):
    configure(spark)
    path = f"{scratch}/in.log"
    with open(path, "w", newline="") as fh:
        fh.write('{"msg":"a"}\r\n\n{"msg":"b"}\nlast')
    got = sorted((r.line_no, r.line) for r in ndjson.read_ndjson_files(spark, path).collect())
    assert got == [(1, '{"msg":"a"}\r'), (2, ""), (3, '{"msg":"b"}'), (4, "last")]


def test_no_records_are_cached_while_the_table_is_written(spark, scratch, monkeypatch):
    lines = spark.createDataFrame([("/logs/a/1", 1, '{"msg":"line"}'), ("/logs/a/1", 2, "junk")], "path STRING, line_no BIGINT, line STRING")
    cached, write = [], ndjson.write_by_day

    def held():
        return set(spark.sparkContext._jsc.getPersistentRDDs().keySet())

    def watched(*args):
        cached.append(held() - before)
        write(*args)

    before = held()
    monkeypatch.setattr(ndjson, "write_by_day", watched)
    result = ndjson.ingest_log_lines(spark, lines, f"{scratch}/l", f"{scratch}/q")
    assert cached == [set()]
    assert [(r.id, r.message) for r in result.logs.collect()] == [(1, "line")]
    assert [(r.line_no, r.line) for r in result.quarantine.collect()] == [(2, "junk")]


def test_no_task_reads_much_packed_text(spark, scratch):
    # Random bytes, made up for the test: 120 row groups of 1 MB.
    table = pa.table({"data": [os.urandom(1 << 20) for _ in range(120)]})
    pq.write_table(table, f"{scratch}/noise.parquet", row_group_size=1)
    configure(spark)
    assert spark.read.parquet(f"{scratch}/noise.parquet").rdd.getNumPartitions() >= 7


def test_one_long_file_is_dealt_to_several_tasks(spark):
    configure(spark)
    lines = spark.range(1, 1_000_001).select(F.lit("/logs/a/1").alias("source"), F.col("id").alias("line_no"))
    tasks = ndjson.partition_by_block(lines).select(F.spark_partition_id().alias("task"))
    assert tasks.distinct().count() > 1
