"""Lines in their surroundings: one timeline of all files, and the lines around each error."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir
from ..sources.ndjson import FieldMapping, classify_lines, clean_line, store_classified
from .ids import DEFAULT_BLOCK_SIZE, assign_ids, block_of, partition_count
from .reports import is_error
from .views import with_position


def merge_timeline(lines: DataFrame, mappings: list[FieldMapping], block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(position, source, line_no, time, inherited, text) for every line that is not blank, rejected ones included.

    A line without a time of its own, such as one of a stack trace, has that of
    the nearest line before it in its file, or else after it. ``position``
    orders all lines by time, source and line number; those without any time
    come last. Times are carried within blocks of a file's lines and then from
    block to block, so a huge file is spread over many tasks.
    """
    parsed = classify_lines(lines.select("path", "line_no", "line"), mappings).select("source", "line_no", "timestamp", "raw", "reason", "line")
    # Read several times below: for the blocks, for the bounds of the sort, and for the lines.
    own = store_classified(parsed, new_work_dir(lines.sparkSession, "parsed"))
    text = F.coalesce("raw", clean_line(F.col("line")))
    own = own.select("source", "line_no", "timestamp", text.alias("text"), block_of("line_no", block_size).alias("__block"))
    rows = own.repartition(partition_count(lines), "source", "__block")
    inside = Window.partitionBy("source", "__block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = rows.withColumn("__before", F.last("timestamp", ignorenulls=True).over(inside))
    timed = F.when(F.col("timestamp").isNotNull(), F.col("line_no"))
    blocks = rows.groupBy("source", "__block").agg(F.min_by("timestamp", timed).alias("first"), F.max_by("timestamp", timed).alias("last"))
    # One row per block of lines. Spark adds up frames that shrink anew for each row, so what comes later is looked at backwards.
    order = Window.partitionBy("source").orderBy("__block")
    backwards = Window.partitionBy("source").orderBy(F.desc("__block"))
    blocks = blocks.select(
        "source", "__block", F.last("last", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("__earlier"),
        # A line without a time before it in its block comes before the block's first time.
        F.last("first", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__later"),
    )
    found = carried.join(blocks, ["source", "__block"]).select(
        "source", "line_no", F.coalesce("timestamp", "__before", "__earlier", "__later").alias("time"),
        F.col("timestamp").isNull().alias("inherited"), "text",
    )
    placed = with_position(found, [F.col("time").asc_nulls_last(), F.col("source"), F.col("line_no")])
    return placed.select(F.col("pos").alias("position"), "source", "line_no", "time", "inherited", "text")


def error_context(logs: DataFrame, lines: DataFrame, before: int = 5, after: int = 5) -> DataFrame:
    """(error_id, place, source, line_no, text): each error line and the lines around it in its file.

    ``place`` is 0 for the error and counts lines that are not blank, rejected
    ones included, before (negative) and after it. All lines are numbered
    through once; an error then meets its neighbours by number.
    """
    if before < 0 or after < 0:
        raise ValueError("before and after must not be negative")
    text = clean_line(F.col("line"))
    shown = lines.select(F.col("path").alias("source"), "line_no", text.alias("text")).where("text != ''")
    numbered = assign_ids(shown, id_col="number")
    errors = logs.where(is_error(F.col("level"))).select(F.col("id").alias("error_id"), "source", "line_no")
    places = errors.join(numbered.drop("text"), ["source", "line_no"]).select(
        "error_id", "source", "number", F.explode(F.sequence(F.lit(-before), F.lit(after))).alias("place")
    )
    wanted = places.select("error_id", "place", "source", (F.col("number") + F.col("place")).alias("number"))
    return wanted.join(numbered, ["source", "number"]).select("error_id", "place", "source", "line_no", "text")
