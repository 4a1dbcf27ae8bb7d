"""Named input tables and the stored log table built from them.

Jobs take a folder holding the input tables as ``<name>.parquet``. The log
table is built from ``log_lines`` once per folder and session, written as
Parquet under the session's checkpoint folder, and read back by every job
that needs it, so that parsing and id assignment are paid for once.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession

from ..session import configure, new_work_dir, work_dir
from ..sources.ndjson import LOG_LINES_SCHEMA, IngestResult, ingest_log_lines, read_log_table, write_by_day

_LOCK = threading.Lock()
_STORED: dict[tuple[str, str], IngestResult] = {}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of the folder."""
    configure(spark)
    if name == "log_lines":
        return spark.read.schema(LOG_LINES_SCHEMA).parquet(table_path(tables_dir, name))
    return spark.read.parquet(table_path(tables_dir, name))


def _key(spark: SparkSession, tables_dir: str) -> tuple[str, str]:
    return (spark.sparkContext.applicationId, tables_dir.rstrip("/"))


def stored_logs(spark: SparkSession, tables_dir: str) -> IngestResult:
    """The stored log table and quarantine of a folder, ingesting them on first use."""
    configure(spark)
    key = _key(spark, tables_dir)
    with _LOCK:
        found = _STORED.get(key)
        if found is None:
            digest = hashlib.sha1(key[1].encode()).hexdigest()[:10]
            base = work_dir(spark, f"logs-{digest}")
            found = ingest_log_lines(
                spark,
                read_table(spark, tables_dir, "log_lines"),
                table_path=f"{base}/logs",
                quarantine_path=f"{base}/quarantine",
                field_mappings=read_table(spark, tables_dir, "field_mappings"),
            )
            _STORED[key] = found
    return found


def log_table(
    spark: SparkSession, tables_dir: str, since: dt.datetime | None = None, until: dt.datetime | None = None,
) -> DataFrame:
    """The canonical log table of a folder (stored once, read back), or only its days from ``since`` to ``until``."""
    return read_log_table(spark, stored_logs(spark, tables_dir).table_path, since, until)


def promoted_log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table with the columns that have been promoted in storage."""
    found = stored_logs(spark, tables_dir)
    return read_log_table(spark, found.table_path, schema=found.schema)


def replace_log_table(spark: SparkSession, tables_dir: str, logs: DataFrame) -> None:
    """Make ``logs``, the log table with more columns, the stored version.

    It is written in full beside the old version before readers are pointed
    to it, so a failed write changes nothing and running readers finish.
    """
    found = stored_logs(spark, tables_dir)
    path = new_work_dir(spark, "logs")
    write_by_day(logs, path)
    with _LOCK:
        found.table_path, found.schema = path, logs.schema
