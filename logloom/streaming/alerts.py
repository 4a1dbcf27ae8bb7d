"""Windowed alerts and error counts over a live log stream.

Every line is expanded into one row per rule it matches, carrying the
rule's tumbling window (aligned to 1970-01-01) and group values; one
streaming aggregation counts all rules at once.

``run_alerts`` writes each alert once, with its final count, in the micro-batch
that closes its window. A window closes when no line of it can arrive any more:
lines come in order of arrival, and a line's own time is at most ``lateness``
before its arrival. So the watermark follows the time of arrival, and a line
with a time far ahead does not close windows early. ``end_of_input`` gives the
record that closes all windows left when a stream ends.

``run_counts`` writes the running count of every window instead, each time it
changes; the latest count of each window is the one that stands.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.filters import Filter, compile_filter, parse_filter, prepare
from ..session import configure, start_with_partitions
from ..sinks.tables import BatchTable
from ..sources.ndjson import FieldMapping, classify_lines


@dataclass(frozen=True)
class AlertRule:
    rule_id: int
    name: str
    filter: Filter
    window_minutes: int
    threshold: int
    group_by: tuple[str, ...]


MAX_RULES = 10_000


def read_alert_rules(df: DataFrame) -> list[AlertRule]:
    """Collect the (bounded) alert-rule configuration table."""
    rows = df.limit(MAX_RULES + 1).collect()
    if len(rows) > MAX_RULES:
        raise ValueError(f"more than {MAX_RULES} alert rules")
    rules = []
    for r in rows:
        rules.append(AlertRule(int(r["rule_id"]), r["name"], parse_filter(r["filter"]), int(r["window_minutes"]),
                               int(r["threshold"]), tuple(r["group_by"] or ())))
    return sorted(rules, key=lambda x: x.rule_id)


COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("group_values", T.ArrayType(T.StringType())),
        T.StructField("n", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)


#: Time of arrival of the record that ends a stream.
END = dt.datetime(9999, 6, 1)


def rule_hits(logs: DataFrame, rules: list[AlertRule]) -> DataFrame:
    """One row per (line, matching rule): rule_id, window_start, window_end, group_values, threshold."""
    names = dict.fromkeys(n for r in rules for n in [*r.filter.fields(), *r.group_by])
    parsed, res = prepare(logs.where(F.col("timestamp").isNotNull()), names)
    secs = F.unix_micros(F.col("timestamp").cast("timestamp")) / F.lit(1_000_000)
    entries = []
    for r in rules:
        width = r.window_minutes * 60
        start_s = F.floor(secs / F.lit(width)) * F.lit(width)
        groups = F.array(*[res.text(g) for g in r.group_by]) if r.group_by else F.array().cast("array<string>")
        matched = F.coalesce(compile_filter(r.filter, res), F.lit(False))
        entries.append(
            F.when(
                matched,
                F.struct(
                    F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                    F.timestamp_seconds(start_s).cast("timestamp_ntz").alias("window_start"),
                    F.timestamp_seconds(start_s + F.lit(width)).cast("timestamp_ntz").alias("window_end"),
                    groups.alias("group_values"),
                    F.lit(r.threshold).cast("bigint").alias("threshold"),
                ),
            )
        )
    # Rules that do not match are dropped behind the explode: a filter inside the array, or one that Spark derives
    # from a plain explode, would evaluate all rules again for every line, and without generated code.
    return parsed.select(F.explode_outer(F.array(*entries)).alias("h")).where("h is not null").select("h.*")


def closing_counts(stream: DataFrame, logs: DataFrame, rules: list[AlertRule], lateness: dt.timedelta, arrival: str) -> DataFrame:
    """Streaming counts per (rule, window, group), each given once, when its window has closed.

    ``logs`` holds the valid lines of ``stream``. The union's first part only
    tells Spark the time: each minute in which lines arrived, as a group
    without a rule. It alone carries a watermark, and groups are kept until
    that passes the end of their window.
    """
    hits = rule_hits(logs, rules).withColumn("closes", F.col("window_end").cast("timestamp"))
    arrived = F.date_trunc("minute", F.col(arrival).cast("timestamp"))
    clock = stream.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in hits.schema.fields if f.name != "closes"], arrived.alias("closes"))
    return (
        clock.withWatermark("closes", f"{int(lateness.total_seconds())} seconds").unionByName(hits)
        .groupBy("closes", "rule_id", "window_start", "window_end", "group_values", "threshold")
        .agg(F.count(F.lit(1)).alias("n"))
        .drop("closes")
    )


def end_of_input(spark: SparkSession) -> DataFrame:
    """One line record that arrives after all others. In the stream's input, it closes every window still open."""
    return spark.range(1).select(
        F.lit("").alias("path"), F.lit(0).cast("bigint").alias("line_no"), F.lit(END).cast("timestamp_ntz").alias("written_at"), F.lit("{}").alias("line")
    )


def run_alerts(
    spark: SparkSession,
    stream: DataFrame,
    mappings: list[FieldMapping],
    rules: list[AlertRule],
    sink_root: str,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(hours=6),
    trigger: dict | None = None,
    state_partitions: int | None = None,
    arrival: str = "written_at",
) -> StreamingQuery:
    """Start the alert job over a stream of line records with their time of ``arrival``.

    Windows whose count reached their rule's threshold are written as they
    close. ``state_partitions`` sets how many partitions hold the window state
    (default: the session's ``spark.sql.shuffle.partitions``).
    """
    configure(spark)
    valid = classify_lines(stream, mappings).where(F.col("reason").isNull()).drop("reason", "line")
    counts = closing_counts(stream, valid, rules, lateness, arrival)
    table = BatchTable(spark, sink_root, COUNTS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        reached = batch.where(F.col("n") >= F.col("threshold"))
        table.write(reached.withColumn("batch", F.lit(batch_id).cast("bigint")), f"{batch_id:012d}")

    writer = (
        counts.writeStream.outputMode("append").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return start_with_partitions(spark, state_partitions, writer.start)


def fired_alerts(spark: SparkSession, sink_root: str) -> DataFrame:
    """The alerts written so far, with the number of the micro-batch that closed each window."""
    return BatchTable(spark, sink_root, COUNTS_SCHEMA).read()


def running_counts(stream_logs: DataFrame, rules: list[AlertRule], lateness: dt.timedelta) -> DataFrame:
    """Streaming counts per (rule, window, group), with a watermark on the window start."""
    longest = max((r.window_minutes for r in rules), default=0)
    delay = int((lateness + dt.timedelta(minutes=longest)).total_seconds())
    hits = rule_hits(stream_logs, rules).withColumn("event_time", F.col("window_start").cast("timestamp"))
    return (
        hits.withWatermark("event_time", f"{delay} seconds")
        .groupBy("rule_id", "event_time", "window_start", "window_end", "group_values")
        .agg(F.count(F.lit(1)).alias("n"))
        .drop("event_time")
    )


def run_counts(
    spark: SparkSession,
    stream: DataFrame,
    mappings: list[FieldMapping],
    rules: list[AlertRule],
    sink_root: str,
    checkpoint: str,
    lateness: dt.timedelta = dt.timedelta(hours=6),
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start the job that keeps the running count of every rule's windows."""
    configure(spark)
    valid = classify_lines(stream, mappings).where(F.col("reason").isNull()).drop("reason", "line")
    counts = running_counts(valid, rules, lateness)
    table = BatchTable(spark, sink_root, COUNTS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.withColumn("batch", F.lit(batch_id).cast("bigint")), f"{batch_id:012d}")

    writer = (
        counts.writeStream.outputMode("update").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return start_with_partitions(spark, state_partitions, writer.start)


def latest_counts(spark: SparkSession, sink_root: str) -> DataFrame:
    """The standing count of every (rule, window, group): the one from the latest batch."""
    table = BatchTable(spark, sink_root, COUNTS_SCHEMA).read()
    key = ["rule_id", "window_start", "window_end", "group_values"]
    return table.groupBy(*key).agg(F.max_by("n", "batch").alias("n"))
