"""How well a log's lines are timed: missing, wrong, unreadable, out-of-order and late times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.json import with_json_fields
from ..sources.ndjson import FieldMapping, chosen_keys, service_of
from .ids import block_of


@dataclass
class TimeAudit:
    """Counts per service, and the rows without a valid time."""

    services: DataFrame
    untimed: DataFrame


def time_values(logs: DataFrame, mappings: list[FieldMapping]) -> DataFrame:
    """Per row its service, the ``value`` it gives as its time, and the ``reason`` why that is none.

    ``reason`` is NULL for rows with a timestamp, else ``missing`` (no value,
    or JSON null), ``not_text`` or ``unreadable``.
    """
    keys = list(dict.fromkeys(["ts", *[m.ts_key for m in mappings]]))
    parsed, fields = with_json_fields(logs.withColumn("service", service_of(F.col("source"))), keys)
    chosen = chosen_keys(F.col("service"), mappings)["ts_key"]

    def pick(value) -> Column:
        return F.coalesce(*[F.when(F.col("__key") == k, value(k)) for k in keys])

    valued = parsed.withColumn("__key", chosen).withColumns({"__kind": pick(fields.kind), "value": pick(fields.text)})
    reason = (
        F.when(F.col("timestamp").isNotNull(), F.lit(None).cast("string"))
        .when(F.col("__kind").isNull() | (F.col("__kind") == "null"), "missing")
        .when(F.col("__kind") != "string", "not_text").otherwise("unreadable")
    )
    return valued.select("id", "source", "line_no", "timestamp", "service", "value", reason.alias("reason"))


def audit_times(logs: DataFrame, lines: DataFrame, mappings: list[FieldMapping], block_size: int | None = None) -> TimeAudit:
    """Judge every row's time; ``lines`` (path, line_no, written_at) says when each line was written.

    ``services`` has service, n_lines, the four counts that add up to it
    (n_missing, n_not_text, n_unreadable, n_valid), n_backwards (valid rows
    with an earlier time than the valid row before them in their file) and
    max_delay_us (the longest time from a row's timestamp to its writing).

    Order is judged within blocks of each file's lines, and then between the
    last and first valid rows of neighbouring blocks, so a huge file is spread
    over many tasks.
    """
    timed = time_values(logs, mappings)
    block = block_of("line_no") if block_size is None else block_of("line_no", block_size)
    written = lines.select(F.col("path").alias("source"), "line_no", "written_at")
    rows = timed.drop("value", "id").join(written, ["source", "line_no"], "left").withColumn("__block", block)
    valid = F.col("reason").isNull()
    # Untimed rows form windows of their own, so that the row before a valid one is a valid one.
    before = F.lag("timestamp").over(Window.partitionBy("source", "__block", valid).orderBy("line_no"))
    delay = F.unix_micros(F.col("written_at").cast("timestamp")) - F.unix_micros(F.col("timestamp").cast("timestamp"))
    blocks = rows.withColumn("__back", valid & (before > F.col("timestamp"))).groupBy("service", "source", "__block").agg(
        F.count("*").alias("n_lines"), *[F.count_if(F.col("reason") == r).alias(f"n_{r}") for r in ("missing", "not_text", "unreadable")],
        F.count_if(valid).alias("n_valid"), F.count_if("__back").alias("__backwards"), F.max(F.when(valid, delay)).alias("__delay"),
        F.min_by("timestamp", F.when(valid, F.col("line_no"))).alias("__first"), F.max_by("timestamp", F.when(valid, F.col("line_no"))).alias("__last"),
    )
    # One row per block of lines.
    earlier = Window.partitionBy("source").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    crossed = blocks.withColumn("__crossed", F.coalesce(F.last("__last", ignorenulls=True).over(earlier) > F.col("__first"), F.lit(False)))
    services = crossed.groupBy("service").agg(
        *[F.sum(c).alias(c) for c in ("n_lines", "n_missing", "n_not_text", "n_unreadable", "n_valid")],
        (F.sum("__backwards") + F.count_if("__crossed")).alias("n_backwards"), F.max("__delay").alias("max_delay_us"),
    )
    return TimeAudit(services, timed.where(~valid).select("id", "value", "reason"))
