"""Counting very many saved views at once."""

from __future__ import annotations

import itertools
import json
from collections import Counter

from logloom.operators.views import SavedView, evaluate_views
from logloom.plans import jobs
from logloom.plans.tables import read_table

from .conftest import data_dir


def _saved(filters: list) -> list[SavedView]:
    return [SavedView(i, f"view {i}", json.dumps(flt), (), 0, 10) for i, flt in enumerate(filters)]


def _counts(logs, saved: list[SavedView], **options) -> dict:
    return {r.view_id: (r.n_rows, r.error) for r in evaluate_views(logs, saved, **options).collect()}


def test_ten_thousand_views(spark):
    logs = jobs.ingest_log_files(spark, data_dir("sf0.001"))
    rows = [(r.level, json.loads(r.raw).get("app_id")) for r in logs.select("level", "raw").collect()]
    known = sorted({x for x in rows if isinstance(x[0], str) and isinstance(x[1], str)})
    asked = list(itertools.islice(itertools.cycle([*known, ("error", "nowhere")]), 5_000))
    filters = [{"op": "and", "children": [{"op": "eq", "field": f, "value": v} for f, v in zip(("level", "app_id"), x, strict=True)]} for x in asked]
    filters += [{"op": "eq", "field": "app_id", "value": service} for _, service in asked]
    found = _counts(logs, _saved(filters))
    both, services = Counter(rows), Counter(service for _, service in rows)
    assert len(found) == 10_000
    assert all(found[i] == (both[x], None) and found[i + 5_000] == (services[x[1]], None) for i, x in enumerate(asked))


def test_groups_of_views_count_as_one(spark):
    """Filters that cannot be looked up, unreadable ones and repeated ids, in groups of three and all at once."""
    logs = jobs.ingest_log_files(spark, data_dir("odd"))
    level, time = {"op": "eq", "field": "level", "value": "error"}, {"op": "eq", "field": "timestamp", "value": "2025-03-14T01:24:14.915321Z"}
    filters = [
        level, time, {}, {"op": "and", "children": [level, time]}, {"op": "and", "children": [level, {**level, "value": "info"}]}, {"op": "no"},
        {"op": "and", "children": [level, level]}, {"op": "not", "children": [level]}, {"op": "eq", "field": "status", "value": 200},
        {"op": "eq", "field": "status", "value": "200"}, {"op": "eq", "field": "id", "value": "7"}, {"op": "eq", "field": "level", "value": None},
    ]
    saved = [*_saved(filters), *jobs._saved(spark, data_dir("odd"))]
    together = _counts(logs, saved)
    assert _counts(logs, saved, at_once=3) == together
    assert together[5][0] is None and together[5][1] and together[10] == (1, None)
    assert evaluate_views(logs, saved + saved[:1]).count() == len(saved) + 1
    assert together[2][0] == logs.count() and read_table(spark, data_dir("odd"), "view_specs").count() == len(saved) - len(filters)
