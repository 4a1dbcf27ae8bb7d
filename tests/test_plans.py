"""Physical plans: no Python in the hot paths, filters reach the scan, one shuffle for ingest."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logloom.operators import filters
from logloom.operators.filters import Eq
from logloom.sources import ndjson
from logloom.session import configure

from .conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    configure(spark)
    folder = data_dir("sf0.001")
    out = tmp_path_factory.mktemp("plans")
    return ndjson.ingest_log_lines(
        spark, spark.read.schema(ndjson.LOG_LINES_SCHEMA).parquet(f"{folder}/log_lines.parquet"),
        f"{out}/logs", f"{out}/q", field_mappings=spark.read.parquet(f"{folder}/field_mappings.parquet"),
    ).logs


def test_ingest_parses_once_and_shuffles_valid_rows_once(spark):
    configure(spark)
    folder = data_dir("sf0.001")
    lines = spark.read.schema(ndjson.LOG_LINES_SCHEMA).parquet(f"{folder}/log_lines.parquet")
    classified = ndjson.classify_lines(lines, []).persist()
    logs = ndjson.number_valid(classified)
    logs.write.format("noop").mode("overwrite").save()
    physical = plan_of(logs)
    classified.unpersist()
    assert "EvalPython" not in physical
    shuffles = [l for l in physical.splitlines() if "Exchange hashpartitioning" in l]
    # Rows move by (source, block); the small block table moves by sort partition for its running sum.
    assert all("__block" in l or "__p" in l for l in shuffles)
    scans = [l.split("InMemoryTableScan")[1] for l in physical.splitlines() if "InMemoryTableScan" in l]
    # One branch reads whole rows, the block counts read only the keys.
    assert any("raw" in s.split("]")[0] for s in scans)
    assert any("raw" not in s.split("]")[0] for s in scans)


def test_time_filter_reaches_parquet(stored):
    lo = F.lit(dt.datetime(2025, 3, 5)).cast("timestamp_ntz")
    plan = plan_of(stored.where(F.col("timestamp") > lo))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp" in plan


def test_keyset_page_bound_reaches_parquet(stored):
    from logloom.operators.views import page_keyset

    plan = plan_of(page_keyset(stored, 100, 20))
    assert "GreaterThan(id,100)" in plan and "TakeOrderedAndProject" in plan


def test_json_filters_stay_in_the_jvm(stored):
    plan = plan_of(filters.apply_filter(stored, Eq("user_id", 42)))
    assert "EvalPython" not in plan and "from_json" in plan


def test_time_range_reads_only_its_days(spark):
    from logloom.plans import jobs

    folder = data_dir("sf0.001")
    lo, hi = dt.datetime(2025, 3, 5, 10), dt.datetime(2025, 3, 5, 11)
    hour = jobs.filter_time_range(spark, folder, lo, hi)
    assert "PartitionFilters: [isnotnull(log_date" in plan_of(hour)
    every = jobs.ingest_log_files(spark, folder)
    inside = every.where(F.col("timestamp").between(F.lit(lo), F.lit(hi)) & (F.col("timestamp") != F.lit(lo)))
    assert sorted(r.id for r in hour.collect()) == sorted(r.id for r in inside.collect())


def test_promoted_fields_are_stored_and_core_readers_do_not_change(spark):
    from logloom.plans import jobs, tables

    folder = data_dir("sf0.001")
    before = jobs.ingest_log_files(spark, folder)
    chosen = [r.field for r in jobs.auto_promote(spark, folder, min_uses=1, top=3).collect()]
    after, promoted = jobs.ingest_log_files(spark, folder), tables.promoted_log_table(spark, folder)
    assert after.columns == before.columns and after.exceptAll(before).isEmpty() and after.count() == before.count()
    assert chosen and set(promoted.columns) - set(after.columns) <= set(chosen)
    assert promoted.count() == after.count()


def test_days_are_written_without_sorting_records(spark, stored, scratch, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    key, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    before = spark.conf.get(key, None)
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **k: (seen.append(spark.conf.get(key, "0")), write(self, *a, **k))[1])
    ndjson.write_by_day(stored, f"{scratch}/days")
    assert int(seen[0]) > 1 and spark.conf.get(key, None) == before
    back = ndjson.read_log_table(spark, f"{scratch}/days")
    assert back.count() == stored.count() and back.exceptAll(stored).isEmpty()


def test_records_are_sorted_in_partitions_that_fit_in_memory(spark, stored):
    from logloom.operators.ids import assign_ids
    from logloom.session import setting

    size = sum(int(str(x.stats().sizeInBytes())) for x in [stored._jdf.queryExecution().optimizedPlan().collectLeaves().head()])
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", f"{size // 4}b"):
        plan = plan_of(assign_ids(stored.drop("id")))
    # Records take more room in memory than in Parquet, so there are more partitions than the files' size asks for.
    counts = [int(l.rsplit("__block", 1)[1].split(",")[1].split(")")[0]) for l in plan.splitlines() if "REPARTITION_BY_NUM" in l and "__block" in l]
    assert counts and min(counts) >= 32


def test_pages_near_the_start_move_only_first_rows(spark, stored):
    from logloom.operators import views

    saved = [
        views.SavedView(i, f"v{i}", '{"op": "ne", "field": "level", "value": "debug"}', (("message", desc),), offset, 20)
        for i, (offset, desc) in enumerate([(0, False), (100, True), (1_100, True), (10**9, False)])
    ]
    assert "WindowGroupLimit" in plan_of(views.pages_of_views(stored, saved))
    got = sorted(tuple(r) for r in views.pages_of_views(stored, saved).collect())
    expected = []
    for sv in saved:
        page = views.get_page(stored, views.View.of(sv.filter_text, sv.sorts), sv.page_offset, sv.page_size)
        expected += [(sv.view_id, r.pos, r.id) for r in page.collect()]
    assert len(got) == 40 + 20 * (stored.where("level != 'debug'").count() > 1_120) and got == sorted(expected)
