"""Operators over the stored sf0.01 log table, each checked against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from logloom.functions.text import go_layout_to_spark, LayoutFormatError
from logloom.operators import analytics, fields, filters, views
from logloom.operators.filters import And, Contains, Eq, Filter, Gt, Gte, Lt, Lte, Match, Ne, Not, Or
from logloom.sources import ndjson

from .conftest import data_dir
from .model import build_log, field, json_text

NOW = dt.datetime(2025, 3, 15)


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    rows = con.execute(f"select path, line_no, line from '{folder}/log_lines.parquet'").fetchall()
    maps = con.execute(f"select service, ts_key, level_key, msg_key from '{folder}/field_mappings.parquet'").fetchall()
    model, _ = build_log(rows, maps)
    out = tmp_path_factory.mktemp("stored")
    result = ndjson.ingest_log_lines(
        spark, spark.read.parquet(f"{folder}/log_lines.parquet"), f"{out}/logs", f"{out}/q",
        field_mappings=spark.read.parquet(f"{folder}/field_mappings.parquet"),
    )
    return result.logs, model


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def obj(r):
    return json.loads(r[6])


def py_value(r, name):
    cols = {"id": 0, "source": 1, "line_no": 2, "timestamp": 3, "level": 4, "message": 5, "raw": 6}
    if name in cols:
        return r[cols[name]], True
    return json_text(obj(r).get(name)), False


def py_match(r, f: Filter):
    """Three-valued evaluation of a filter on one model row: True, False or None."""
    if f.op == "and":
        vals = [py_match(r, c) for c in f.children]
        return False if False in vals else (None if None in vals else True)
    if f.op == "or":
        vals = [py_match(r, c) for c in f.children]
        return True if True in vals else (None if None in vals else False)
    if f.op == "not":
        v = py_match(r, f.children[0])
        return None if v is None else not v
    value, is_col = py_value(r, f.field)
    v = f.value
    if value is None:
        return None
    if f.op == "contains":
        return v in str(value)
    if f.op == "match":
        return re.search(v, str(value)) is not None
    ops = {"eq": lambda a, b: a == b, "ne": lambda a, b: a != b, "gt": lambda a, b: a > b,
           "gte": lambda a, b: a >= b, "lt": lambda a, b: a < b, "lte": lambda a, b: a <= b}
    cmp = ops[f.op]
    if isinstance(value, dt.datetime):
        if isinstance(v, str):
            from .model import parse_time
            t = parse_time(v)
            return None if t is None else cmp(value, t)
        return None
    if isinstance(v, bool):
        if is_col:
            text = str(value)
            return cmp(text == "true", v) if text in ("true", "false") else None
        raw = obj(r).get(f.field)
        return cmp(raw, v) if isinstance(raw, bool) else None
    if isinstance(v, int):
        if isinstance(value, int):
            return cmp(value, v)
        text = str(value).strip()
        if re.fullmatch(r"[+-]?\d+", text):
            return cmp(int(text), v)
        try:
            x = float(text)
        except ValueError:
            return None
        if x != x:
            return None
        return cmp(x, float(v))
    if isinstance(v, float):
        try:
            x = float(str(value).strip())
        except ValueError:
            return None
        return cmp(x, v)
    return cmp(str(value).encode("utf-8"), v.encode("utf-8"))


CASES = [
    Eq("user_id", 42), Ne("level", "debug"), Gt("user_id", 10), Gte("status", 500), Lt("duration_ms", 5.5),
    Lte("timestamp", "2025-03-02T00:00:00Z"), Contains("message", "timeout"), Match("deployment_id", "^dep-00[1-3]$"),
    And(Eq("level", "error"), Gt("timestamp", "2025-03-14T00:00:00Z")), Or(Eq("status", 500), Eq("status", 503), Eq("level", "ERROR")),
    Not(Eq("worker_id", "w-3")), And(), Or(), Eq("mixed", True), Ne("Trace_ID", "x"), Gt("line_no", 100),
]


@pytest.mark.parametrize("flt", CASES, ids=[c.to_json() for c in CASES])
def test_filters_match_model(table, flt):
    logs, model = table
    expected = sorted(r[0] for r in model if py_match(r, flt) is True)
    assert ids(filters.apply_filter(logs, flt)) == expected


def test_filter_json_round_trip():
    f = And(Eq("a", 1), Not(Or(Match("b", "x"), Lt("c", 2.5))))
    assert filters.parse_filter(f.to_json()) == f
    assert filters.parse_filter("{}") == Filter()
    for bad in ['{"op": "nope"}', '{"op": "not", "children": []}', "[1]", "{", '{"op": "eq", "field": "a"}']:
        with pytest.raises(filters.FilterError):
            filters.parse_filter(bad)


def test_positions_follow_sort_order(table):
    logs, model = table
    sorts = [("status", True), ("timestamp", False)]
    got = {r.id: r.pos for r in views.sort_view(logs, sorts).collect()}

    def key(r):
        s = field(r[6], "status")
        t = r[3]
        return ((0, tuple(-b for b in s.encode())) if s is not None else (1, ()),
                (0, t) if t is not None else (1, dt.datetime.min), r[0])

    # Descending text: compare by negated bytes with a terminator so prefixes sort after.
    def desc_text(s):
        return tuple(255 - b for b in s.encode()) + (256,)

    def key2(r):
        s = field(r[6], "status")
        t = r[3]
        return ((0, desc_text(s)) if s is not None else (1, ()), (0, t) if t is not None else (1, dt.datetime.min), r[0])

    expected = [r[0] for r in sorted(model, key=key2)]
    assert [i for i, _ in sorted(got.items(), key=lambda kv: kv[1])] == expected
    assert sorted(got.values()) == list(range(1, len(model) + 1))


def test_pages_concatenate_to_view(table):
    logs, model = table
    view = views.View.of('{"op": "ne", "field": "level", "value": "info"}', [("endpoint", True)])
    whole = [r.id for r in views.set_view(logs, view).orderBy("pos").collect()]
    pages = []
    for off in range(0, len(whole) + 200, 997):
        pages += [r.id for r in views.get_page(logs, view, off, 997).orderBy("pos").collect()]
    assert pages == whole
    assert views.get_page(logs, view, 10**9, 20).count() == 0
    assert views.get_page(logs, view, 0, 0).count() == 0


def test_view_over_many_partitions_keeps_every_row(spark):
    # Made-up records; their texts make the sort's own copy differ in width from the counts'.
    raw = F.concat(F.lit('{"k": "'), F.xxhash64("id").cast("string"), F.lit('"}'))
    logs = spark.range(1, 120_001, numPartitions=16).select(
        "id", F.lit("/logs/a/b.log").alias("source"), F.col("id").alias("line_no"), F.lit(None).cast("timestamp_ntz").alias("timestamp"),
        F.lit("info").alias("level"), F.xxhash64("id").cast("string").alias("message"), raw.alias("raw"),
    )
    view = views.View.of("{}", [("message", False)])
    whole = {r.pos: r.id for r in views.set_view(logs, view).select("pos", "id").collect()}
    assert sorted(whole) == list(range(1, 120_001)) and len(set(whole.values())) == 120_000
    page = {r.pos: r.id for r in views.get_page(logs, view, 110_000, 30).collect()}
    assert page == {p: whole[p] for p in range(110_001, 110_031)}


def test_patterns_and_long_numbers_in_filters(spark, table):
    logs, _ = table
    with pytest.raises(filters.FilterError):
        filters.parse_filter('{"op": "match", "field": "message", "value": "("}')
    assert filters.apply_filter(logs, filters.Lt("id", 10**30)).count() == logs.count()
    assert filters.apply_filter(logs, filters.Gt("user_id", 10**400)).count() == 0


@pytest.mark.parametrize("layout", ["January 2006", "Monday", "15:04:05.000000000", "MST"])
def test_unsupported_time_tokens_fail(layout):
    with pytest.raises(ValueError):
        go_layout_to_spark(layout)


def test_message_templates_and_service_graph(spark):
    # Made-up lines of one trace through two services.
    rows = [(i, "/logs/a/x.log", i, f"2025-03-01 00:00:0{i}", level, message, f'{{"trace_id": "t", "app_id": "{app}"}}')
            for i, level, message, app in [(1, "info", "took 5 ms", "a"), (2, "ERROR", "took  7 ms", "b"), (3, None, None, "a")]]
    logs = spark.createDataFrame(rows, "id BIGINT, source STRING, line_no BIGINT, timestamp STRING, level STRING, message STRING, raw STRING")
    logs = logs.withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    found = analytics.message_templates(logs).collect()
    assert [(r.template, r.n_lines, r.n_messages, r.n_services, r.n_errors, r.example_id) for r in found] == [("took <*> ms", 2, 2, 1, 1, 1)]
    hops = sorted(tuple(r) for r in analytics.trace_service_graph(logs).collect())
    assert hops == [("a", "b", 1, 1, 1, 1e6), ("b", "a", 1, 1, 0, 1e6)]


def test_evaluate_views_counts(table, spark):
    logs, model = table
    saved = views.read_saved_views(spark.read.parquet(f"{data_dir('sf0.01')}/view_specs.parquet"))
    got = {r.view_id: (r.n_rows, r.error) for r in views.evaluate_views(logs, saved).collect()}
    for sv in saved:
        f = filters.parse_filter(sv.filter_text)
        assert got[sv.view_id][0] == sum(1 for r in model if py_match(r, f) is True), sv.filter_text


def test_page_keyset_visits_every_row_once(table):
    logs, model = table
    seen, last = [], 0
    while True:
        page = [r.id for r in views.page_keyset(logs, last, 4000).collect()]
        if not page:
            break
        seen += page
        last = max(page)
    assert seen == [r[0] for r in model]


def test_promote_is_idempotent_and_case_checked(table):
    logs, model = table
    once = fields.promote_field(logs, "worker_id")
    twice = fields.promote_field(once, "worker_id")
    assert once.columns == twice.columns
    got = {r.id: r.worker_id for r in twice.select("id", "worker_id").collect()}
    assert got == {r[0]: field(r[6], "worker_id") for r in model}
    with pytest.raises(fields.PromotionError):
        fields.promote_field(logs, "Message")
    assert fields.promote_field(logs, "level").columns == logs.columns


def test_promote_typed(table):
    logs, model = table
    got = {r.id: r.duration_ms for r in fields.promote_typed(logs, "duration_ms", "double").collect()}
    for r in model:
        v = obj(r).get("duration_ms")
        if isinstance(v, bool) or v is None:
            exp = None
        elif isinstance(v, (int, float)):
            exp = float(v)
        elif isinstance(v, str):
            try:
                exp = float(v)
            except ValueError:
                exp = None
        else:
            exp = None
        assert got[r[0]] == exp or (exp != exp and got[r[0]] != got[r[0]])


def test_typed_values(table):
    logs, model = table
    got = {r.id: r for r in fields.typed_values(logs, "mixed", "int").collect()}
    expected = {r[0]: obj(r)["mixed"] for r in model if "mixed" in obj(r)}
    assert set(got) == set(expected)
    for i, v in expected.items():
        kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
                else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")
        assert got[i].json_kind == kind
        if kind == "number" and isinstance(v, int) and -(2**63) <= v < 2**63:
            assert got[i].as_int == v and got[i].error is None
        if kind == "string":
            assert got[i].error == "type mismatch" and got[i].as_int is None
        if kind == "null":
            assert got[i].error == "null value"


def test_discover_fields(table):
    logs, model = table
    counts = Counter()
    for r in model:
        for k, v in obj(r).items():
            kind = ("null" if v is None else "boolean" if isinstance(v, bool) else "number" if isinstance(v, (int, float))
                    else "string" if isinstance(v, str) else "array" if isinstance(v, list) else "object")
            counts[(k, kind)] += 1
    got = {(r.field, r.json_type): r.n_rows for r in fields.discover_fields(logs).collect()}
    assert got == dict(counts)


def test_expand_json_fields(table):
    logs, model = table
    got = {r.id: json.loads(r.record) for r in fields.expand_json_fields(logs, ["headers", "body"]).collect()}
    dec = json.JSONDecoder()
    for r in model:
        rec = obj(r)
        for k in ("headers", "body"):
            v = rec.get(k)
            if isinstance(v, str) and v.strip():
                try:
                    parsed, end = dec.raw_decode(v.strip())
                    if not v.strip()[end:].strip():
                        rec[k] = parsed
                except json.JSONDecodeError:
                    pass
        assert got[r[0]] == rec


def test_layout_report_and_formats(table, spark):
    logs, model = table
    layout = fields.read_layout(spark.read.parquet(f"{data_dir('sf0.01')}/layouts.parquet"), "default")
    got = {r.id: r for r in fields.render_layout_report(logs, layout).collect()}
    for r in model[:500]:
        g = got[r[0]]
        ts = "" if r[3] is None else r[3].strftime("%H:%M:%S.") + f"{r[3].microsecond // 1000:03d}"
        assert g.timestamp == ts.ljust(14)[:14]
        assert g.message == (r[5] or "").ljust(40)[:40]
        assert g.app_id == (field(r[6], "app_id") or "").ljust(12)[:12]
    assert go_layout_to_spark("2006-01-02T15:04:05.000000") == "yyyy'-'MM'-'dd'T'HH':'mm':'ss.SSSSSS"
    assert go_layout_to_spark("Jan 02 15:04:05") == "MMM' 'dd' 'HH':'mm':'ss"
    with pytest.raises(LayoutFormatError):
        go_layout_to_spark("January 2")


def test_correlate_traces(table):
    logs, model = table
    groups = defaultdict(list)
    for r in model:
        t = field(r[6], "trace_id")
        if t is not None:
            groups[t].append(r)
    got = {r.trace_id: r for r in analytics.correlate_traces(logs).collect()}
    assert set(got) == set(groups)
    for t, rs in list(groups.items())[:300]:
        g = got[t]
        times = [r[3] for r in rs if r[3] is not None]
        assert g.n_lines == len(rs)
        assert g.n_services == len({field(r[6], "app_id") for r in rs} - {None})
        assert g.first_ts == (min(times) if times else None)


def test_linked_ids_match_union_find(table):
    logs, model = table
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    members = {}
    for r in model:
        keys = [f"r:{v}" for v in [field(r[6], "request_id")] if v is not None] + [
            f"t:{v}" for v in [field(r[6], "trace_id")] if v is not None]
        if not keys:
            continue
        members[r[0]] = keys
        for k in keys[1:]:
            parent[find(k)] = find(keys[0])
    comp_min = {}
    for i, keys in members.items():
        root = find(keys[0])
        comp_min[root] = min(comp_min.get(root, i), i)
    expected = {i: comp_min[find(keys[0])] for i, keys in members.items()}
    got = {r.id: r.cluster for r in analytics.correlate_linked_ids(logs).collect()}
    assert got == expected


def test_request_response_spans(table):
    logs, model = table
    req, resp = defaultdict(list), defaultdict(list)
    for r in model:
        rid = field(r[6], "request_id")
        if rid is None or r[3] is None:
            continue
        if r[5] == "request received":
            req[rid].append(r)
        elif r[5] == "request completed":
            resp[rid].append(r)
    expected = {}
    for rid, rs in req.items():
        if len(rs) == 1 and resp.get(rid):
            first = min(resp[rid], key=lambda x: (x[3], x[0]))
            delta = first[3] - rs[0][3]
            expected[rid] = (rs[0][3], first[3], delta // dt.timedelta(microseconds=1), field(first[6], "status"))
    got = {r.request_id: (r.request_ts, r.response_ts, r.span_us, r.status) for r in analytics.request_response_spans(logs).collect()}
    assert got == expected


def test_search_messages(table):
    logs, model = table
    terms = ["cache", "miss", "timeout"]
    exp = {}
    for r in model:
        if r[5] is None:
            continue
        toks = set(t for t in re.split(r"[^0-9a-zà-ÿ]+", r[5].lower()) if t)
        hits = len(toks & set(terms))
        if hits:
            exp[r[0]] = hits
    got = {r.id: (r.hits, r["rank"]) for r in analytics.search_messages(logs, terms, "any").collect()}
    assert {k: v[0] for k, v in got.items()} == exp
    levels = sorted(set(exp.values()), reverse=True)
    assert all(v[1] == levels.index(v[0]) + 1 for v in got.values())


def test_field_usage(spark):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    rows = con.execute(f"select distinct query_id, fields from '{folder}/query_log.parquet'").fetchall()
    c = Counter()
    for _, fs in rows:
        for f in set(x for x in fs if x is not None):
            c[f] += 1
    got = {r.field: r.n for r in analytics.field_usage(spark.read.parquet(f"{folder}/query_log.parquet")).collect()}
    assert got == dict(c)


def test_pages_of_views_match_single_view_pages(table, spark):
    logs, _ = table
    saved = views.read_saved_views(spark.read.parquet(f"{data_dir('sf0.01')}/view_specs.parquet"))
    got = sorted(tuple(r) for r in views.pages_of_views(logs, saved).collect())
    expected = []
    for sv in saved:
        _, view = views.saved_view(saved, sv.view_id)
        for r in views.get_page(logs, view, sv.page_offset, sv.page_size).collect():
            expected.append((sv.view_id, r.pos, r.id))
    assert got == sorted(expected)


def test_layout_promotion_skips_case_twins(table):
    logs, _ = table
    layout = [fields.LayoutColumn("Message"), fields.LayoutColumn("worker_id"), fields.LayoutColumn("Worker_ID"),
              fields.LayoutColumn("body", demote=True), fields.LayoutColumn("timestamp")]
    assert fields.layout_promotions(layout, logs.columns) == ["worker_id"]
    projected = fields.layout_project(logs, layout)
    assert projected.columns == ["id", "Message", "worker_id", "Worker_ID", "timestamp"]


def test_unreadable_views_and_summary(table):
    logs, model = table
    saved = [
        views.SavedView(1, "bad json", "{", (), 0, 1),
        views.SavedView(2, "bad op", '{"op": "between", "field": "a", "value": 1}', (), 0, 1),
        views.SavedView(3, "none", "{}", (), 0, 1),
        views.SavedView(4, "errors", '{"op": "eq", "field": "level", "value": "error"}', (), 0, 1),
    ]
    got = {r.view_id: (r.n_rows, r.error) for r in views.evaluate_views(logs, saved).collect()}
    assert got[1][0] is None and got[1][1] and got[2][0] is None and "between" in got[2][1]
    assert got[3] == (len(model), None)
    assert got[4] == (sum(1 for r in model if r[4] == "error"), None)
    summary = views.view_summary(logs, views.View.of(saved[3].filter_text)).orderBy("position").collect()
    assert [(r.position, r.name, r.type) for r in summary] == [
        (1, "id", "bigint"), (2, "source", "string"), (3, "line_no", "bigint"), (4, "timestamp", "timestamp_ntz"),
        (5, "level", "string"), (6, "message", "string")]
    assert {r.row_count for r in summary} == {got[4][0]}
