"""Work on log lines that is done once for each line, however often the result is used."""

from __future__ import annotations

import glob

import pytest

from logloom.operators.filters import Eq
from logloom.operators.timeline import merge_timeline
from logloom.session import configure
from logloom.sources import ndjson
from logloom.streaming import alerts

# Made-up lines of one file; the second is no record.
LINES = [("/logs/a/1.log", 1, '{"ts":"2025-03-01T00:00:00Z","level":"info","msg":"x"}'), ("/logs/a/1.log", 2, "no record"),
         ("/logs/a/1.log", 3, '{"ts":"2025-03-01T00:00:01Z","level":"error","msg":"y"}')]
SCHEMA = "path string, line_no bigint, line string"


@pytest.mark.parametrize("job", [merge_timeline, ndjson.log_frame_parsed_once])
def test_lines_are_read_once(spark, job):
    configure(spark)
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = spark.createDataFrame(LINES, SCHEMA).repartition(4).mapInArrow(count, SCHEMA)
    assert job(lines, []).count() == (3 if job is merge_timeline else 2)
    assert read.value == 3


def test_rules_are_evaluated_once_for_each_line(spark):
    configure(spark)
    logs = ndjson.build_log_frame(spark.createDataFrame(LINES, SCHEMA), [])
    hits = alerts.rule_hits(logs, [alerts.AlertRule(1, "one level", Eq("level", "error"), 5, 1, ())])
    assert hits.count() == 1
    assert hits._jdf.queryExecution().optimizedPlan().toString().count("= error") == 1
