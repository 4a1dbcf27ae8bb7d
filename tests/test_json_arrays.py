"""Array files are cut into elements as they were written. All files are made up for the tests."""

from __future__ import annotations

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from logloom.functions.json import number_of
from logloom.functions.time import parse_rfc3339, rfc3339_literal
from logloom.operators.filters import Gt, apply_filter
from logloom.session import configure
from logloom.sources.json_array import array_elements, load_json_array

values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(), st.floats(allow_nan=False, allow_infinity=False), st.text()),
    lambda kids: st.one_of(st.lists(kids, max_size=3), st.dictionaries(st.text(), kids, max_size=3)), max_leaves=12,
)


@given(st.lists(values, max_size=5), st.sampled_from([None, 1, "\t"]), st.booleans())
def test_elements_keep_their_text(items, indent, ascii_only):
    text = f" \n{json.dumps(items, indent=indent, ensure_ascii=ascii_only)}\r\n"
    assert array_elements(text) == [json.dumps(i, separators=(",", ":"), ensure_ascii=ascii_only) for i in items]


@pytest.mark.parametrize("text", ["", "{}", "[", "[1", "[1,]", "[,1]", "[1 2]", "[1]]", "[1] x", "[NaN]", "[01]", '["a]', "[[1]", "[1}", "null", "[" * 5000])
def test_what_is_no_array(text):
    assert array_elements(text) is None


def test_numbers_and_escapes_survive(spark, scratch):
    configure(spark)
    content = '[ {"ts": "2025-03-01T00:00:00Z", "n": 123456789012345678.25, "s": "a b\\u00e9\\/"}, 1.50, "4 2", {"b":1e3,"a":{}} , [1e3, {"b": 1, "a": 2}], null]'
    files = spark.createDataFrame([("/exports/api/b.json", content), ("/exports/api/a.json", "[1"), ("/exports/api/c.json", None), ("/exports/api/d.json", "[]")],
                                  "path STRING, content STRING")
    loaded = load_json_array(spark, files, [], f"{scratch}/elements")
    assert [(r.id, r.line_no, r.raw) for r in loaded.logs.orderBy("id").collect()] == [
        (1, 1, '{"ts":"2025-03-01T00:00:00Z","n":123456789012345678.25,"s":"a b\\u00e9\\/"}'), (2, 4, '{"b":1e3,"a":{}}')]
    assert sorted(tuple(r) for r in loaded.quarantine.collect() if r.line_no) == [
        ("/exports/api/b.json", 2, "not_object", "1.50"), ("/exports/api/b.json", 3, "not_object", '"4 2"'),
        ("/exports/api/b.json", 5, "not_object", '[1e3,{"b":1,"a":2}]'), ("/exports/api/b.json", 6, "not_object", "null")]
    assert sorted(r.path for r in loaded.quarantine.where("reason = 'not_array'").collect()) == ["/exports/api/a.json", "/exports/api/c.json"]


def test_only_decimal_text_is_a_number(spark):
    texts = ["12", " 1.5 ", "-.5e3", "+7.", "12d", "12f", "NaN", "Infinity", "0x10", "1_000", "", "e3", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert [r[0] for r in rows.select(number_of(rows.t)).collect()] == [12.0, 1.5, -500.0, 7.0] + [None] * 9
    logs = spark.createDataFrame([(i, json.dumps({"user_id": t})) for i, t in enumerate(texts)], "id BIGINT, raw STRING")
    assert [r.id for r in apply_filter(logs, Gt("user_id", 10)).collect()] == [0]
    assert [r.id for r in apply_filter(logs, Gt("user_id", 1.0)).collect()] == [0, 1, 3]


def test_times_to_the_letter(spark):
    configure(spark)
    good = {
        "2025-03-01T10:00:00+19:00": "2025-02-28 15:00:00", "2025-03-01T10:00:00.1234567-23:59": "2025-03-02 09:59:00.123456",
        "2025-03-01t10:00:00z": "2025-03-01 10:00:00", "2025-03-01T10:00:00+18:00": "2025-02-28 16:00:00",
    }
    bad = ["2025-03-01T10:00:00Z\n", " 2025-03-01T10:00:00Z", "2025-03-01T10:00:00", "2025-03-01T10:00:00+24:00", "2025-02-30T10:00:00Z", "2025-03-01T25:00:00+19:00"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t STRING")
    found = [r[0] for r in rows.select(parse_rfc3339(rows.t)).collect()]
    assert [str(t) for t in found[: len(good)]] == list(good.values()) and found[len(good) :] == [None] * len(bad)
    assert [rfc3339_literal(t) for t in [*good, *bad]] == found
