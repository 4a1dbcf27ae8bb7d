"""The stored word index gives the same answers as a scan, from the searched words' entries alone."""

from __future__ import annotations

from collections import Counter

import pytest

from logloom.operators.analytics import search_messages
from logloom.plans import jobs
from logloom.plans.tables import log_table
from logloom.sinks.search_index import SearchIndex

from .conftest import data_dir

# Made-up messages.
MESSAGES = ["Cache miss: cache-7", "cache", "MISS!", None, "", "...", "Größe ÉTÉ été", "naïve Σίσυφος", "a_b a b", "misses", "x" * 50_000 + " cache"]


def _words(text):
    return Counter("".join(c if c.isalnum() else " " for c in text or "").lower().split())


@pytest.fixture(scope="module")
def logs(spark):
    return spark.createDataFrame(list(enumerate(MESSAGES)), "id BIGINT, message STRING")


def test_entries(spark, logs, scratch):
    index = SearchIndex(spark, f"{scratch}/index", buckets=4)
    index.write(logs)
    expected = sorted((w, i, n) for i, m in enumerate(MESSAGES) for w, n in _words(m).items())
    assert sorted(tuple(r) for r in index.entries().collect()) == expected
    for terms in (["cache", "Miss"], ["été"], ["ΣΊΣΥΦΟΣ"], ["a", "b"], ["none"], [], ["MISSES", "größe", "7"]):
        for mode in ("any", "all"):
            scan = {(r.id, r.hits, r["rank"]) for r in search_messages(logs, terms, mode).collect()}
            assert {(r.id, r.hits, r["rank"]) for r in index.search(terms, mode).collect()} == scan
            folded = {w for t in terms for w in _words(t)}
            hits = {i: len(folded & set(_words(m))) for i, m in enumerate(MESSAGES)}
            assert {(i, h) for i, h, _ in scan} == {(i, h) for i, h in hits.items() if h >= max(1, len(folded) if mode == "all" else 1)}


def test_search_reads_its_own_buckets_only(spark, scratch):
    folder = data_dir("sf0.001")
    jobs.build_search_index(spark, folder, path=f"{scratch}/index")
    index = SearchIndex(spark, f"{scratch}/index")
    found = index.search(["cache", "miss", "timeout"])
    scan = search_messages(log_table(spark, folder))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, scan.select("id", "hits", "rank").collect()))
    files = index.entries_of(["timeout"]).inputFiles()
    assert {f.split("bucket=")[1].split("/")[0] for f in found.inputFiles()} >= {f.split("bucket=")[1].split("/")[0] for f in files}
    plan = index.entries_of(["timeout"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bucket" in plan and "PushedFilters: [IsNotNull(token), EqualTo(token,timeout)]" in plan
