"""Changes of settings, against a plain-Python version and on made-up configurations."""

from __future__ import annotations

import json

import pytest

from logloom.operators.configurations import config_changes
from logloom.plans import jobs
from logloom.plans.tables import read_table

from . import model
from .conftest import data_dir


def _flat(value: dict, path: tuple = ()) -> dict:
    found = {}
    for key, inner in value.items():
        found |= _flat(inner, (*path, key)) if isinstance(inner, dict) and inner else {(*path, key): inner}
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_changes_in_a_log(spark, scale):
    folder = data_dir(scale)
    lines = [(r.path, r.line_no, r.line) for r in read_table(spark, folder, "log_lines").collect()]
    mappings = [(r.service, r.ts_key, r.level_key, r.msg_key) for r in read_table(spark, folder, "field_mappings").collect()]
    expected, before = {}, {}
    for number, source, _, timestamp, _, _, raw in model.build_log(lines, mappings)[0]:
        config = json.loads(raw).get("config")
        if config is None:
            continue
        new = _flat(json.loads(config) if isinstance(config, str) else config)
        old = before.get(source, new)
        before[source] = new
        for path in old.keys() | new.keys():
            values = [json.dumps(s[path], separators=(",", ":")) if path in s else None for s in (old, new)]
            if values[0] != values[1]:
                expected[number, path] = (source, timestamp, *values)
    found = {(r.id, tuple(r.path)): (r.source, r.timestamp, r.old_value, r.new_value) for r in jobs.config_changes(spark, folder).collect()}
    assert found == expected


@pytest.mark.parametrize("block_size", [2, 1000])
def test_changes_of_made_up_configurations(spark, block_size):
    configs = [
        '{"a": {"b": 1.50, "c": [1, {"x": 1, "y": 2}]}, "d": "\\u0041", "a.b": 1}',
        # The same values in other spellings.
        '{"d": "A", "a.b": 10e-1, "a": {"c": [1.0, {"y": 2, "x": 1}], "b": 15E-1}}',
        '"not a configuration"', '"{} and more"', "[1]", "null", "7", '"{\\"a\\": NaN}"',
        json.dumps('{"a": {"b": "1.5", "c": {}}, "d": null, "e": 1, "e": 12345678901234567890.10}'),
        "{}",
        '{"a": {"\\ud800": true}}',
    ]
    rows = [(i, "/logs/x/1", i * 3, f'{{"config": 1, "config": {c}}}') for i, c in enumerate(configs)]
    rows += [(50, "/logs/x/2", 1, '{"config": {"a": 1}}'), (51, "/logs/x/3", 1, '{"config": {"a": 2}}'), (52, "/logs/x/3", 2, '{"Config": {"a": 3}}')]
    logs = spark.createDataFrame(rows, "id BIGINT, source STRING, line_no BIGINT, raw STRING").selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS timestamp")
    found = {(r.id, *r.path): (r.old_value, r.new_value) for r in config_changes(logs, block_size=block_size).collect()}
    assert found == {
        (8, "a", "b"): ("15E-1", '"1.5"'), (8, "a", "c"): ('[1.0,{"y":2,"x":1}]', "{}"), (8, "d"): ('"A"', "null"),
        (8, "a.b"): ("10e-1", None), (8, "e"): (None, "12345678901234567890.10"),
        (9, "a", "b"): ('"1.5"', None), (9, "a", "c"): ("{}", None), (9, "d"): ("null", None), (9, "e"): ("12345678901234567890.10", None),
        (10, "a", "?"): (None, "true"),
    }
    assert config_changes(logs.limit(0)).count() == 0
