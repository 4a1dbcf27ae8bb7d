"""Exported pages and promotions in the stored log table."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from logloom.plans import jobs
from logloom.plans.tables import promoted_log_table, read_table

from .conftest import data_dir


def test_every_view_has_one_file_in_page_order(spark, scratch, monkeypatch):
    folder, base = data_dir("sf0.001"), f"{scratch}/pages"
    monkeypatch.setattr(jobs, "new_work_dir", lambda *_: base)
    found = jobs.export_view_page(spark, folder)
    files = spark.read.text(base, wholetext=True, recursiveFileLookup=True).select(F.input_file_name().alias("path"), "value").collect()
    views = [r.view_id for r in read_table(spark, folder, "view_specs").select("view_id").collect()]
    assert sorted(int(f.path.split("view_id=")[1].split("/")[0]) for f in files) == sorted(views)
    assert len({f.value.split("\n")[0] for f in files}) == 1
    assert found.count() == jobs.get_page(spark, folder).count()
    for file in files:
        rows = list(csv.reader(io.StringIO(file.value)))[1:]
        positions = [int(r[0]) for r in rows]
        assert positions == sorted(positions)


def test_later_promotions_keep_earlier_ones(spark):
    folder = data_dir("sf0.001")
    first = {r.field for r in jobs.auto_promote(spark, folder, min_uses=1, top=3).collect()}
    jobs.auto_promote(spark, folder, min_uses=1, top=1)
    assert len(first) == 3 and first <= set(promoted_log_table(spark, folder).columns)
