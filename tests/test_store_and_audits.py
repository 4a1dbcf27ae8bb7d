"""The log store, the time audit and the deployment comparison against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from logloom.operators.times import audit_times
from logloom.plans import jobs
from logloom.plans.tables import read_table
from logloom.sinks.store import LogStore
from logloom.sources.ndjson import FieldMapping, build_log_frame, read_field_mappings

from . import model
from .conftest import data_dir


def _inputs(spark, folder):
    lines = [(r.path, r.line_no, r.line, r.written_at) for r in read_table(spark, folder, "log_lines").collect()]
    mappings = [(r.service, r.ts_key, r.level_key, r.msg_key) for r in read_table(spark, folder, "field_mappings").collect()]
    return lines, mappings


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


def test_log_store_holds_every_record_once(spark, folder, scratch):
    lines, mappings = _inputs(spark, folder)
    elements, bad = [], []
    for r in read_table(spark, folder, "array_files").collect():
        try:
            items = json.loads(r.content, parse_constant=model._no_constants)
        except (TypeError, ValueError):
            items = None
        if not isinstance(items, list):
            bad.append((r.path, None, "not_array"))
            continue
        elements += [(r.path, i, json.dumps(x, ensure_ascii=False)) for i, x in enumerate(items, 1) if isinstance(x, dict)]
        bad += [(r.path, i, "not_object") for i, x in enumerate(items, 1) if not isinstance(x, dict)]
    logs, rejected = model.build_log([x[:3] for x in lines] + elements, mappings)
    fields = ["request_id", "endpoint", "status", "duration_ms", "user_id", "headers"]
    found = jobs.build_log_store(spark, folder, root=scratch)
    assert found.columns == [*"id source line_no timestamp level message raw log_date".split(), *fields]
    got = found.orderBy("id").collect()
    assert [r[:6] for r in got] == [r[:6] for r in logs]
    for r, expected in zip(got, logs):
        assert json.loads(r.raw) == json.loads(expected[6]) and r.log_date == (r.timestamp and r.timestamp.date())
        record = json.loads(r.raw)
        for f in fields:
            assert r[f] == model.json_text(record.get(f)) or isinstance(record[f], float) and float(r[f]) == record[f]
    store = LogStore(spark, scratch)
    assert sorted(map(str, store.quarantine().select("path", "line_no", "reason").collect())) == sorted(
        f"Row(path={p!r}, line_no={n}, reason={why!r})" for p, n, why in bad + [x[:3] for x in rejected])


def test_stopped_run_leaves_the_store_and_the_next_completes_it(spark, scratch, monkeypatch):
    store = LogStore(spark, scratch)
    lines = spark.createDataFrame([("/logs/a/1", 1, '{"msg":"line"}'), ("/logs/a/1", 2, "junk")], "path STRING, line_no BIGINT, line STRING")
    files = spark.createDataFrame([("/logs/a/1", '[{"msg":"element"}, 5]'), ("/logs/a/2", "[")], "path STRING, content STRING")
    with pytest.raises(FileNotFoundError):
        store.table()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr("logloom.sinks.store.write_by_day", stop)
        store.build(lines, files, [], [])
    assert store.versions() == []
    expected = [(1, "/logs/a/1", 1, "line"), (2, "/logs/a/1", 1, "element")]
    for runs in (1, 2):
        store.build(lines, files, [], [])
        assert len(store.versions()) == runs
        assert [(r.id, r.source, r.line_no, r.message) for r in store.table().orderBy("id").collect()] == expected
        assert store.quarantine().count() == 3


def _audit(lines, mappings):
    logs, _ = model.build_log([x[:3] for x in lines], mappings)
    keys, written = {m[0]: m[1] for m in mappings}, {(p, n): w for p, n, _, w in lines}
    found, last = {}, {}
    for _, source, line_no, timestamp, _, _, raw in logs:
        service = model.service_of(source)
        row = found.setdefault(service, [0] * 6 + [None])
        value = json.loads(raw).get(keys.get(service, "ts"))
        row[0] += 1
        row[4 if timestamp else 1 if value is None else 3 if isinstance(value, str) else 2] += 1
        if timestamp:
            row[5] += source in last and last[source] > timestamp
            last[source] = timestamp
            delay = (written[source, line_no] - timestamp) // dt.timedelta(microseconds=1)
            row[6] = delay if row[6] is None else max(row[6], delay)
    return {k: tuple(v) for k, v in found.items()}


def test_time_audit(spark, folder):
    lines, mappings = _inputs(spark, folder)
    expected = _audit(lines, mappings)
    assert {r.service: tuple(r)[1:] for r in jobs.audit_log_times(spark, folder).collect()} == expected
    # Blocks of three lines: most neighbours lie in different blocks.
    table = read_table(spark, folder, "log_lines")
    used = read_field_mappings(read_table(spark, folder, "field_mappings"))
    audit = audit_times(build_log_frame(table, used), table, used, block_size=3)
    assert {r.service: tuple(r)[1:] for r in audit.services.collect()} == expected
    assert audit.untimed.count() == sum(r[1] + r[2] + r[3] for r in expected.values())


def test_untimed_rows_name_their_reason(spark):
    values = ['"2025-03-01T00:00:00Z"', "null", "5", '"soon"', "{}", '""']
    lines = [("/logs/crm/1", i, f'{{"when":{v},"ts":"2025-03-01T00:00:00Z"}}', dt.datetime(2025, 3, 1)) for i, v in enumerate(values, 1)]
    table = spark.createDataFrame([*lines, ("/logs/crm/1", 9, "{}", dt.datetime(2025, 3, 1))], "path STRING, line_no BIGINT, line STRING, written_at TIMESTAMP_NTZ")
    mappings = [FieldMapping("crm", "when", "level", "msg")]
    audit = audit_times(build_log_frame(table, mappings), table, mappings)
    assert [tuple(r) for r in audit.untimed.orderBy("id").collect()] == [
        (2, None, "missing"), (3, "5", "not_text"), (4, "soon", "unreadable"), (5, "{}", "not_text"), (6, "", "unreadable"), (7, None, "missing")]


def _deployments(logs):
    groups, errors = {}, []
    for _, _, _, timestamp, level, message, raw in logs:
        record = json.loads(raw)
        service, deployment = model.json_text(record.get("app_id")), model.json_text(record.get("deployment_id"))
        error = (level or "").lower() == "error"
        if timestamp and error:
            errors.append((service, message, timestamp))
        if timestamp and deployment is not None:
            groups.setdefault((service, deployment), []).append((timestamp, error, message))
    found, before = {}, {}
    for (service, deployment), rows in sorted(groups.items(), key=lambda g: (min(g[1])[0], g[0][1])):
        first, rate = min(r[0] for r in rows), sum(r[1] for r in rows) / len(rows)
        old = {m for s, m, t in errors if s == service and t < first}
        previous = before.get(service)
        before[service] = (deployment, rate)
        found[service, deployment] = (first, len(rows), sum(r[1] for r in rows), rate, previous and previous[0],
                                      previous and pytest.approx(rate - previous[1]), sorted({m for _, e, m in rows if e and m is not None} - old))
    return found


def test_deployments(spark, folder):
    lines, mappings = _inputs(spark, folder)
    expected = _deployments(model.build_log([x[:3] for x in lines], mappings)[0])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in jobs.compare_deployments(spark, folder).collect()} == expected


def test_deployments_of_made_up_lines(spark):
    from logloom.operators.deployments import compare_deployments

    rng = random.Random(5)
    lines = []
    for i in range(400):
        record = {"ts": f"2025-03-01T00:{rng.randrange(60):02}:00Z", "level": rng.choice(["error", "ERROR", "info"]), "msg": rng.choice(["a", "b", "É", "c", None]),
                  "app_id": rng.choice(["s", "t", None]), "deployment_id": rng.choice([None, "d1", "d2", 3])}
        if record["deployment_id"] and rng.random() < 0.7:
            record["ts"] = f"2025-03-01T0{len(str(record['deployment_id']))}:{rng.randrange(60):02}:00Z"
        lines.append(("/logs/x/1", i, json.dumps(record)))
    table = build_log_frame(spark.createDataFrame(lines, "path STRING, line_no BIGINT, line STRING"), [])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in compare_deployments(table).collect()} == _deployments(model.build_log(lines, [])[0])
    assert compare_deployments(table.limit(0)).count() == 0
