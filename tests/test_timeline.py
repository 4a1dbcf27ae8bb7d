"""The timeline and the context of errors against plain-Python versions."""

from __future__ import annotations

import datetime as dt

import pytest

from logloom.operators.timeline import merge_timeline
from logloom.plans import jobs
from logloom.plans.tables import read_table
from logloom.sources.ndjson import read_field_mappings

from . import model
from .conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(spark, request):
    """(folder, {path: [(line_no, text, own time, level)]} of lines that are not blank, in order)."""
    folder = data_dir(request.param)
    mappings = {r.service: (r.ts_key, r.level_key) for r in read_table(spark, folder, "field_mappings").collect()}
    files = {}
    for r in sorted(read_table(spark, folder, "log_lines").collect(), key=lambda r: (r.path, r.line_no)):
        reason, record = model.parse_line(r.line)
        if reason is not None:
            ts, level = mappings.get(model.service_of(r.path), ("ts", "level"))
            found = record[1] if reason == "ok" else {}
            text = r.line.removesuffix("\r").strip(model.WHITESPACE)
            files.setdefault(r.path, []).append((r.line_no, text, model.parse_time(found.get(ts)), model.json_text(found.get(level)), reason == "ok"))
    return folder, files


@pytest.mark.parametrize("block_size", [None, 4])
def test_timeline(spark, tables, block_size):
    folder, files = tables
    expected = []
    for path, lines in files.items():
        times = [t for _, _, t, _, _ in lines]
        for i, (line_no, text, own, _, _) in enumerate(lines):
            near = [t for t in [*times[: i + 1][::-1], *times[i:]] if t is not None]
            expected.append((path, line_no, near[0] if near else None, own is None, text))
    expected.sort(key=lambda r: (r[2] is None, r[2] or dt.datetime.min, r[0].encode(), r[1]))
    if block_size is None:
        found = jobs.merge_timeline(spark, folder)
    else:
        mappings = read_field_mappings(read_table(spark, folder, "field_mappings"))
        found = merge_timeline(read_table(spark, folder, "log_lines"), mappings, block_size)
    assert [tuple(r) for r in found.orderBy("position").collect()] == [(i, *r) for i, r in enumerate(expected, 1)]


@pytest.mark.parametrize("before, after", [(5, 5), (0, 2)])
def test_error_context(spark, tables, before, after):
    folder, files = tables
    expected, number = [], 0
    for path in sorted(files, key=str.encode):
        lines = files[path]
        for i, (_, _, _, level, valid) in enumerate(lines):
            number += valid
            if valid and (level or "").lower() == "error":
                for at in range(max(0, i - before), min(len(lines), i + after + 1)):
                    expected.append((number, at - i, path, *lines[at][:2]))
    assert sorted(map(tuple, jobs.error_context(spark, folder, before, after).collect())) == expected
