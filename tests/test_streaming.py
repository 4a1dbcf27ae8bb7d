"""Streaming jobs on small landed inputs, compared with the batch results."""

from __future__ import annotations

import datetime as dt
import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F
from logloom.session import configure
from logloom.streaming import rotating

# Made-up log lines for the test: two files, one junk line, one late line.
LINES = [
    ("/logs/a/1.log", 1, dt.datetime(2025, 3, 1, 0, 0, 1), '{"ts":"2025-03-01T00:00:00Z","level":"error","msg":"x","app_id":"a"}'),
    ("/logs/b/1.log", 1, dt.datetime(2025, 3, 1, 0, 0, 2), '{"ts":"2025-03-01T00:01:00Z","level":"ERROR","msg":"y","app_id":"b"}'),
    ("/logs/a/1.log", 2, dt.datetime(2025, 3, 1, 0, 6, 0), "not json"),
    ("/logs/a/1.log", 3, dt.datetime(2025, 3, 1, 0, 7, 0), '{"ts":"2025-03-01T00:07:00Z","level":"info","msg":"z","app_id":"a","deployment_id":"d1"}'),
    ("/logs/b/1.log", 2, dt.datetime(2025, 3, 1, 2, 0, 0), '{"ts":"2025-03-01T00:02:00Z","level":"error","msg":"late","app_id":"b"}'),
    ("/logs/a/1.log", 4, dt.datetime(2025, 3, 1, 3, 0, 0), '{"ts":"2025-03-01T03:00:00Z","level":"error","msg":"w","app_id":"a"}'),
]


def land(spark, folder, rows, chunks):
    schema = "path string, line_no bigint, written_at timestamp_ntz, line string"
    size = -(-len(rows) // chunks)
    for i in range(chunks):
        part = rows[i * size:(i + 1) * size]
        if part:
            frame = pd.DataFrame(part, columns=["path", "line_no", "written_at", "line"])
            frame["written_at"] = frame["written_at"].astype("datetime64[us]")
            frame.to_parquet(f"{folder}/c{i:03d}.parquet")


def brute_rotation(ops):
    """Replay file operations directly: the lines each followed inode emits."""
    seen, state, out = set(), {}, []
    for op in sorted(ops, key=lambda o: o[0]):
        if op[0] in seen:
            continue
        seen.add(op[0])
        op_id, kind, path, inode, data = op
        if kind == "create":
            state[inode] = [path, not path.endswith(".1"), "", 1]
        elif kind == "append":
            s = state[inode]
            text = s[2] + data
            parts = text.split("\n")
            for p in parts[:-1]:
                if s[1]:
                    out.append((inode, s[3], s[0], p[:-1] if p.endswith("\r") else p))
                    s[3] += 1
            s[2] = parts[-1]
        elif kind in ("truncate", "delete"):
            state[inode][2] = ""
    return sorted(out)


def test_rotating_files_match_replay(spark, scratch):
    configure(spark)
    # Made-up operations: rename rotation, copy-and-truncate, delete-and-create, a split line and a duplicate.
    ops = [
        (1, "create", "/tail/s/a.log", 10, None), (2, "append", "/tail/s/a.log", 10, "one\ntw"),
        (3, "append", "/tail/s/a.log", 10, "o\r\nthree"), (3, "append", "/tail/s/a.log", 10, "o\r\nthree"),
        (4, "rename", "/tail/s/a.log", 10, None), (5, "create", "/tail/s/a.log", 11, None),
        (6, "append", "/tail/s/a.log", 11, "four\n"), (7, "create", "/tail/s/a.log.1", 12, None),
        (8, "append", "/tail/s/a.log.1", 12, "four\n"), (9, "append", "/tail/s/a.log", 11, "half"),
        (10, "truncate", "/tail/s/a.log", 11, None), (11, "append", "/tail/s/a.log", 11, "five\nsix"),
        (12, "delete", "/tail/s/a.log", 11, None), (13, "create", "/tail/s/a.log", 13, None),
        (14, "append", "/tail/s/a.log", 13, "seven\n"), (15, "append", "/tail/s/a.log.1", 10, "\n"),
    ]
    os.makedirs(f"{scratch}/in")
    frame = pd.DataFrame(
        [(o[0], dt.datetime(2025, 3, 1), o[2], o[1], o[3], o[4], None) for o in ops],
        columns=["op_id", "at", "path", "op", "inode", "data", "to_path"],
    )
    frame["at"] = frame["at"].astype("datetime64[us]")
    frame["to_path"] = frame["to_path"].astype("string")
    frame["data"] = frame["data"].astype("string")
    frame.iloc[:8].to_parquet(f"{scratch}/in/c000.parquet")
    q = rotating.follow_rotating_files(spark, rotating.read_file_ops_stream(spark, f"{scratch}/in", 1), f"{scratch}/sink", f"{scratch}/ck")
    q.awaitTermination()
    # The last file delivers an append again whose file has been deleted since.
    for name, part in (("c001", frame.iloc[8:]), ("c002", frame.iloc[11:12])):
        part.to_parquet(f"{scratch}/in/{name}.parquet")
        q = rotating.follow_rotating_files(spark, rotating.read_file_ops_stream(spark, f"{scratch}/in", 1), f"{scratch}/sink", f"{scratch}/ck")
        q.awaitTermination()
    got = sorted(tuple(r) for r in rotating.emitted_lines(spark, f"{scratch}/sink").collect())
    assert got == brute_rotation([(o[0], o[1], o[2], o[3], o[4]) for o in ops])
    assert ("/tail/s/a.log", "three") in {(g[2], g[3]) for g in got}
