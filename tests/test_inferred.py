"""Columns inferred from the keys of all records."""

from __future__ import annotations

import json

import pytest

from logloom.plans import jobs
from logloom.session import configure
from logloom.sources.inferred import load_inferred

from .conftest import data_dir


def _logs(spark, records: list[str]):
    return configure(spark).createDataFrame(list(enumerate(records, 1)), "id BIGINT, raw STRING")


def test_types_and_names(spark):
    logs = _logs(spark, [
        '{"n": 1, "f": 1, "s": "x", "mixed": 1, "o": {"a": 1}, "none": null, "id": "own", "a.b": true, "Case": 1, "case": 2}',
        '{"n": 2, "n": 3, "f": 2.5, "s": null, "mixed": "y", "o": [1], "it\'s `q`": "z", "case__2": 5}',
        "{}",
    ])
    found = load_inferred(logs)
    kinds = dict(found.dtypes)
    assert kinds == {
        "id": "bigint", "Case": "bigint", "a.b": "boolean", "case__3": "bigint", "case__2": "bigint", "f": kinds["f"], "id__2": "string",
        "it's `q`": "string", "mixed": "variant", "n": "bigint", "none": "variant", "o": "variant", "s": "string",
    }
    rows = [r.asDict() for r in found.orderBy("id").collect()]
    assert [r["n"] for r in rows] == [1, 3, None] and [float(r["f"] or 0) for r in rows] == [1.0, 2.5, 0.0]
    assert (rows[0]["Case"], rows[0]["case__3"], rows[1]["case__2"], rows[0]["id__2"], rows[1]["it's `q`"]) == (1, 2, 5, "own", "z")
    assert [r["mixed"] and r["mixed"].toPython() for r in rows] == [1, "y", None]


def test_rare_keys_share_a_map(spark):
    """Every line has a key of its own, more than there may be columns."""
    logs = _logs(spark, [json.dumps({"common": i, f"own{i}": {"i": i}}) for i in range(3000)])
    found = load_inferred(logs, max_columns=1)
    assert found.columns == ["id", "common", "other_keys"]
    others = {r.id: {k: v.toPython() for k, v in r.other_keys.items()} for r in found.collect()}
    assert others == {i + 1: {f"own{i}": {"i": i}} for i in range(3000)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_value_of_a_log_is_loaded(spark, scale):
    records = {r.id: json.loads(r.raw) for r in jobs.ingest_log_files(spark, data_dir(scale)).select("id", "raw").collect()}
    found = jobs.load_inferred(spark, data_dir(scale))
    given = {key for record in records.values() for key in record}
    assert len(found.columns) == len(given) + 1
    filled = {r.id: sum(v is not None for v in r) - 1 for r in found.collect()}
    assert filled.keys() == records.keys()
    # A null in a column of its own type is NULL; in a VARIANT column it may stay a JSON null.
    for i, record in records.items():
        assert sum(v is not None for v in record.values()) <= filled[i] <= len(record)
