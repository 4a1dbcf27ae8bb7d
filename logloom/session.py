"""Session settings and shared storage locations.

Every job calls :func:`configure` first. The settings it pins are ones the
log semantics depend on: timestamps are read and written as UTC wall-clock
values, and JSON records with duplicate keys keep the last value instead of
being rejected. It also keeps the rows of one task small enough for its memory.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SETTINGS = {
    # Offsets in log timestamps are converted to UTC; TIMESTAMP_NTZ values hold UTC.
    "spark.sql.session.timeZone": "UTC",
    # Duplicate JSON keys keep the last occurrence, as in the raw record's reader.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Maps built from JSON objects keep the last of duplicate keys.
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Log text takes about ten times as much memory as in Parquet. A task that reads
    # Spark's usual 128 MB would have over 1 GB of rows to shuffle, and spill them.
    "spark.sql.files.maxPartitionBytes": "16m",
}

_RUN_ID = uuid.uuid4().hex[:12]


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the log semantics need to this session."""
    for key, value in _SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a local session with no checkpoint folder set, a fresh temporary folder
    is used; on a cluster the setting is required, because a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
            current = sc.getCheckpointDir() or current
    if not current:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a shared folder "
                "(for example on HDFS or object storage) before running jobs"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="logloom-ckpt-"))
        current = sc.getCheckpointDir()
    return current.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A folder for tables this process writes, unique to this run."""
    return f"{checkpoint_dir(spark)}/logloom-{_RUN_ID}/{name}"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder that no earlier call has used."""
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:8]}")


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Run a block with one session setting changed, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def start_with_partitions(spark: SparkSession, partitions: int | None, start):
    """Call ``start()`` with ``spark.sql.shuffle.partitions`` set to ``partitions``.

    A stateful streaming query fixes its number of state partitions from
    this setting when it first starts and keeps it in its checkpoint; the
    session's own value is restored afterwards.
    """
    if not partitions:
        return start()
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(int(partitions)))
    try:
        return start()
    finally:
        spark.conf.set(key, previous)
