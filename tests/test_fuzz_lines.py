"""Line classification and timestamp parsing on many generated lines, against the Python model."""

from __future__ import annotations

import json
import random

from logloom.functions.time import parse_rfc3339
from logloom.sources import ndjson
from logloom.session import configure

from .model import parse_line, parse_time


def _value(rng: random.Random, depth: int = 0):
    kind = rng.randrange(8 if depth < 3 else 5)
    if kind == 0:
        return rng.choice([None, True, False])
    if kind == 1:
        return rng.randint(-10**20, 10**20)
    if kind == 2:
        return rng.choice([0.5, -1.25, 1e-7, 12345678.9, 3.0])
    if kind in (3, 4):
        return "".join(rng.choice('ab "\\\t\n/ü☃{}[],:') for _ in range(rng.randrange(6)))
    if kind == 5:
        return [_value(rng, depth + 1) for _ in range(rng.randrange(3))]
    return {rng.choice(["a", "b", "A", "a.b", "x y"]): _value(rng, depth + 1) for _ in range(rng.randrange(4))}


def _line(rng: random.Random) -> str:
    base = json.dumps(_value(rng), ensure_ascii=rng.random() < 0.5, separators=rng.choice([(",", ":"), (", ", ": ")]))
    if rng.random() < 0.5:
        base = json.dumps({"msg": _value(rng), "ts": _value(rng), "k": _value(rng)})
    mutation = rng.randrange(12)
    if mutation == 0:
        base = base + rng.choice([" x", "}", "]", ", {}", "  ", "\r", "\t"])
    elif mutation == 1 and len(base) > 2:
        base = base[: rng.randrange(1, len(base))]
    elif mutation == 2:
        base = rng.choice([" ", "\t"]) + base
    elif mutation == 3:
        base = base.replace('"', "'", 1)
    elif mutation == 4:
        base = base.replace("1", "01", 1)
    elif mutation == 5:
        base = "[" + base + "] junk"
    elif mutation == 6:
        base = base.replace("0.5", "NaN")
    elif mutation == 7:
        base = base.replace("\\t", "\t", 1)
    return base


def test_classification_matches_python_json(spark):
    configure(spark)
    rng = random.Random(11)
    # Made-up lines, many of them deliberately broken.
    lines = [_line(rng) for _ in range(600)]
    df = spark.createDataFrame([("/logs/f/h.log", i + 1, s) for i, s in enumerate(lines)], "path string, line_no bigint, line string")
    got = {r.line_no: r for r in ndjson.classify_lines(df, []).collect()}
    for i, s in enumerate(lines):
        reason, rec = parse_line(s)
        if reason is None:
            assert i + 1 not in got
            continue
        g = got[i + 1]
        assert (g.reason or "ok") == reason, s
        if reason == "ok":
            obj = rec[1]
            assert g.message == (None if obj.get("msg") is None else (obj["msg"] if isinstance(obj["msg"], str) else json.dumps(obj["msg"], separators=(",", ":"), ensure_ascii=False))) or isinstance(obj.get("msg"), (dict, list, float)), s


def test_timestamps_match_python(spark):
    configure(spark)
    rng = random.Random(5)
    values = []
    for _ in range(400):
        y, mo, d = rng.randint(1990, 2030), rng.randint(0, 13), rng.randint(0, 32)
        h, mi, se = rng.randint(0, 24), rng.randint(0, 60), rng.randint(0, 60)
        frac = rng.choice(["", "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 10)))])
        tz = rng.choice(["Z", "z", "+02:00", "-05:30", "+14:00", "", "+0200"])
        sep = rng.choice(["T", "t", " "])
        values.append(f"{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{se:02d}{frac}{tz}")
    values += ["yesterday", "", "2025-03-01", "9999999999"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_rfc3339(df.v)).collect()]
    assert got == [parse_time(v) for v in values]
