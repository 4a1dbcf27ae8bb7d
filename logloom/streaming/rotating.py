"""Following growing log files through rotation, from a feed of file operations.

The feed holds one row per operation on a file (``create``, ``append``,
``rename``, ``truncate``, ``delete``), identified by inode and numbered by
``op_id``. A file is followed when its inode was created at a path that does
not end in ``.1`` (rotated copies are not followed again). For every
followed inode the appended bytes are joined in operation order and cut into
lines at newlines; a truncate drops the bytes not yet emitted, including an
unfinished line, and reading restarts at byte 0. An unfinished last line is
never emitted.

The state per inode (its path, the unfinished fragment, the next line
number and the last operation applied) lives in Spark's state store, keyed
by inode, so a restarted query resumes from stored positions. Operations at
or below the last applied ``op_id`` are duplicates and are ignored. That
number outlives a delete, so an operation delivered again later is still
known; file systems use inodes again, which bounds what is remembered.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..session import configure, start_with_partitions
from ..sinks.tables import BatchTable

FILE_OPS_SCHEMA = T.StructType(
    [
        T.StructField("op_id", T.LongType()),
        T.StructField("at", T.TimestampNTZType()),
        T.StructField("path", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("inode", T.LongType()),
        T.StructField("data", T.StringType()),
        T.StructField("to_path", T.StringType()),
    ]
)

LINES_SCHEMA = "inode BIGINT, seq BIGINT, path STRING, line STRING"
STATE_SCHEMA = "path STRING, followed BOOLEAN, fragment STRING, next_seq BIGINT, last_op BIGINT"

ROTATED_SUFFIX = ".1"

# The per-inode function runs in Python workers; shipping this module by
# value means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_lines(fragment: str, data: str) -> tuple[list[str], str]:
    """Complete lines of ``fragment + data`` (without newline and one trailing CR) and the rest."""
    text = fragment + data
    parts = text.split("\n")
    done = [p[:-1] if p.endswith("\r") else p for p in parts[:-1]]
    return done, parts[-1]


def follow_inode(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Apply one inode's operations of a micro-batch in op order; emit finished lines."""
    (inode,) = key
    if state.exists:
        path, followed, fragment, next_seq, last_op = state.get
    else:
        path, followed, fragment, next_seq, last_op = None, False, "", 1, -1
    ops = pd.concat(list(batches), ignore_index=True).sort_values("op_id", kind="stable")
    out_seq, out_path, out_line = [], [], []
    for op_id, op, op_path, data in zip(ops["op_id"], ops["op"], ops["path"], ops["data"]):
        op_id = int(op_id)
        if op_id <= last_op:
            continue
        last_op = op_id
        if op == "create":
            path = op_path
            followed = not str(op_path).endswith(ROTATED_SUFFIX)
            fragment, next_seq = "", 1
        elif op == "append":
            if path is None:
                path = op_path
                followed = not str(op_path).endswith(ROTATED_SUFFIX)
            lines, fragment = split_lines(fragment, data if isinstance(data, str) else "")
            if followed:
                for line in lines:
                    out_seq.append(next_seq)
                    out_path.append(path)
                    out_line.append(line)
                    next_seq += 1
        elif op == "truncate":
            fragment = ""
        elif op == "delete":
            path, followed, fragment, next_seq = None, False, "", 1
        # A rename keeps the inode and what has been read of it.
    state.update((path, bool(followed), fragment, int(next_seq), int(last_op)))
    if out_seq:
        yield pd.DataFrame({"inode": [inode] * len(out_seq), "seq": out_seq, "path": out_path, "line": out_line})


def read_file_ops_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FILE_OPS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def follow_rotating_files(
    spark: SparkSession, ops: DataFrame, sink_root: str, checkpoint: str, trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the job that turns a stream of file operations into emitted lines.

    ``state_partitions`` sets how many partitions hold the per-inode state
    (default: the session's ``spark.sql.shuffle.partitions``).
    """
    configure(spark)
    lines = ops.groupBy("inode").applyInPandasWithState(
        follow_inode, LINES_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    table = BatchTable(spark, sink_root, T._parse_datatype_string(LINES_SCHEMA))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, f"{batch_id:012d}")

    writer = (
        lines.writeStream.outputMode("append").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return start_with_partitions(spark, state_partitions, writer.start)


def emitted_lines(spark: SparkSession, sink_root: str) -> DataFrame:
    return BatchTable(spark, sink_root, T._parse_datatype_string(LINES_SCHEMA)).read()
