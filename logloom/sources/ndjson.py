"""NDJSON log ingest: raw lines to the canonical log table.

The canonical log table has one row per valid line::

    id BIGINT, source STRING, line_no BIGINT, timestamp TIMESTAMP_NTZ,
    level STRING, message STRING, raw STRING

``raw`` keeps the whole record, so any field can be read or promoted later.
A line is valid when, after removing one trailing CR and surrounding white
space, it is exactly one JSON object. Blank lines are skipped; other lines go
to a quarantine table with the reason.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import record_kind_checks, variant_text
from ..functions.time import parse_rfc3339
from ..operators.ids import assign_ids, block_of, partition_count
from ..session import configure, new_work_dir, setting

LOG_COLUMNS = ["id", "source", "line_no", "timestamp", "level", "message", "raw"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("line", T.StringType()),
    ]
)

QUARANTINE_SCHEMA = "path STRING, line_no BIGINT, reason STRING, line STRING"

# Characters trimmed around a line: ASCII white space.
WHITESPACE = " \t\n\r\x0b\x0c"

DEFAULT_KEYS = ("ts", "level", "msg")

# The longest JSON number at the start of a text (RFC 8259 number grammar).
JSON_NUMBER_PREFIX = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?"

# Days that a task writes without sorting its rows; with more, the rest of them are sorted.
OPEN_DAYS = 32

# A cap on the configuration table of per-service key names; it is read on the driver.
MAX_FIELD_MAPPINGS = 100_000


@dataclass(frozen=True)
class FieldMapping:
    """Key names one service uses for the core fields."""

    service: str
    ts_key: str
    level_key: str
    msg_key: str


def read_field_mappings(df: DataFrame | None) -> list[FieldMapping]:
    """Collect the (small, bounded) field-mapping configuration table."""
    if df is None:
        return []
    rows = df.select("service", "ts_key", "level_key", "msg_key").limit(MAX_FIELD_MAPPINGS + 1).collect()
    if len(rows) > MAX_FIELD_MAPPINGS:
        raise ValueError(f"field_mappings has more than {MAX_FIELD_MAPPINGS} rows")
    return [FieldMapping(r.service, r.ts_key, r.level_key, r.msg_key) for r in rows]


def service_of(path: Column) -> Column:
    """The second segment of a path such as ``/logs/<service>/<host>.log``."""
    return F.nullif(F.regexp_extract(path, r"^/*[^/]+/+([^/]+)", 1), F.lit(""))


def clean_line(line: Column) -> Column:
    """Remove one trailing CR, then surrounding white space."""
    no_cr = F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)
    return F.trim(no_cr, F.lit(WHITESPACE))


def _variant_path(key: str, prefix: str = "$") -> str:
    if "'" not in key and "\\" not in key:
        return f"{prefix}['{key}']"
    if '"' not in key and "\\" not in key:
        return f'{prefix}["{key}"]'
    raise ValueError(f"unsupported key name for a core field: {key!r}")


def core_key_names(mappings: list[FieldMapping]) -> list[str]:
    keys = list(DEFAULT_KEYS)
    for m in mappings:
        for k in (m.ts_key, m.level_key, m.msg_key):
            if k not in keys:
                keys.append(k)
    return keys


def _pick(values: dict[str, Column], service: Column, mappings: list[FieldMapping], attr: str, default: str) -> Column:
    expr = None
    for m in mappings:
        cond = service == F.lit(m.service)
        v = values[getattr(m, attr)]
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return values[default] if expr is None else expr.otherwise(values[default])


def with_core_columns(
    df: DataFrame, obj: str, service: str, mappings: list[FieldMapping], prefix: str = "$",
) -> DataFrame:
    """Add timestamp, level and message read from the parsed record ``obj``.

    ``prefix`` is the path of the record inside ``obj`` (``$[0]`` when the
    record is the first element of an array). Each step is its own
    projection so that every value is computed once.
    """
    values = {k: F.variant_get(F.col(obj), _variant_path(k, prefix), "variant") for k in core_key_names(mappings)}
    svc = F.col(service)
    picked = df.withColumns(
        {
            "__ts_v": _pick(values, svc, mappings, "ts_key", "ts"),
            "__level_v": _pick(values, svc, mappings, "level_key", "level"),
            "__msg_v": _pick(values, svc, mappings, "msg_key", "msg"),
        }
    )
    ts_text = picked.withColumn(
        "__ts_text",
        F.when(F.schema_of_variant(F.col("__ts_v")) == "STRING", F.col("__ts_v").cast("string")),
    )
    return ts_text.withColumns(
        {
            "timestamp": parse_rfc3339(F.col("__ts_text")),
            "level": variant_text(F.col("__level_v")),
            "message": variant_text(F.col("__msg_v")),
        }
    ).drop("__ts_v", "__level_v", "__msg_v", "__ts_text")


def chosen_keys(service: Column, mappings: list[FieldMapping]) -> dict[str, Column]:
    """The key names used for each core field of a line's service."""
    out = {}
    for attr, default in (("ts_key", "ts"), ("level_key", "level"), ("msg_key", "msg")):
        expr = None
        for m in mappings:
            cond = service == F.lit(m.service)
            expr = F.when(cond, F.lit(getattr(m, attr))) if expr is None else expr.when(cond, F.lit(getattr(m, attr)))
        out[attr] = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return out


def log_frame_parsed_once(lines: DataFrame, mappings: list[FieldMapping]) -> DataFrame:
    """The log table of lines that are already spread over the cluster, parsed into files once.

    Numbering reads the parsed lines twice; a lazy parse, and all that leads to ``lines``, would run as often.
    """
    parsed = classify_lines(lines.select("path", "line_no", "line"), mappings, dealt=True)
    return number_valid(store_classified(parsed, new_work_dir(lines.sparkSession, "parsed")))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that arrives in fewer partitions than the cluster has cores.

    Parsing is CPU-bound; an input stored as a few large row groups would
    otherwise be parsed by a few tasks. Large inputs already arrive in many
    partitions and are left alone.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def classify_lines(lines: DataFrame, mappings: list[FieldMapping], keep: tuple[str, ...] = (), dealt: bool = False) -> DataFrame:
    """Parse each non-blank line once and classify it.

    Output: source, line_no, timestamp, level, message, raw, reason, line,
    then the ``keep`` columns. ``reason`` is NULL for valid object lines,
    else ``not_json``, ``trailing_text`` or ``not_object``. Lines that come from
    a join are ``dealt`` already; counting their partitions would run the join.
    """
    source = lines if keep or dealt else spread(lines)
    cleaned = source.select(
        F.col("path").alias("source"),
        F.col("line_no"),
        F.col("line"),
        clean_line(F.col("line")).alias("__text"),
        *[F.col(k) for k in keep],
    ).where(F.col("__text") != "")
    text = F.col("__text")
    wrapped, keyed_ok = record_kind_checks(text)
    checked = cleaned.select(
        "source", "line_no", "line", "__text", *keep,
        wrapped.alias("__wrapped"), keyed_ok.alias("__keyed_ok"),
        service_of(F.col("source")).alias("__service"),
    )
    single_value = F.col("__wrapped").isNotNull() & F.col("__keyed_ok")
    flagged = checked.withColumns(
        {"__single": single_value, "__is_object": single_value & text.startswith("{")}
    )
    with_obj = flagged.withColumn("__obj", F.when(F.col("__is_object"), F.col("__wrapped")))
    # A number or literal directly followed by other characters ("123]",
    # "truex") is a whole JSON value with text behind it, but the parser
    # rejects the token outright; these prefixes name that case.
    value_then_text = text.rlike(JSON_NUMBER_PREFIX + ".") | text.rlike(r"^(true|false|null).")
    reason = (
        F.when(F.col("__is_object"), F.lit(None).cast("string"))
        .when(F.col("__single"), F.lit("not_object"))
        .when(F.try_parse_json(text).isNotNull() | value_then_text, F.lit("trailing_text"))
        .otherwise(F.lit("not_json"))
    )
    core = with_core_columns(with_obj, "__obj", "__service", mappings, prefix="$[0]")
    return core.select(
        "source",
        "line_no",
        "timestamp",
        "level",
        "message",
        F.when(F.col("__is_object"), text).alias("raw"),
        reason.alias("reason"),
        "line",
        *keep,
    )


def store_classified(classified: DataFrame, path: str) -> DataFrame:
    """Write classified lines to ``path`` and open them, so that several steps use one parse.

    Files take a fraction of the memory that a cache of whole records does, which
    later steps need for their rows, and a step reads only the columns it uses. The
    text of a valid line is in ``raw``; ``line`` is kept for rejected lines alone.
    """
    kept = classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    kept.write.parquet(path)
    return classified.sparkSession.read.schema(kept.schema).parquet(path)


def partition_by_block(rows: DataFrame, path: str = "source") -> DataFrame:
    """Hash-partition rows on (path, block of line numbers), adding ``__block``.

    This is the one shuffle of ingest, done after parsing, so only valid
    rows move and each line is parsed once. The id assignment (block counts
    and per-block numbering) runs on this partitioning without shuffling the
    rows again. A block holds at most ``DEFAULT_BLOCK_SIZE`` lines, so no key
    is larger than that.
    """
    keyed = rows.withColumn("__block", block_of("line_no"))
    # A fixed count, not left to adaptive coalescing: the partitions become
    # the stored table's files, and later scans are only as parallel as those.
    return keyed.repartition(partition_count(rows), path, "__block")


def number_valid(classified: DataFrame, start: int = 0) -> DataFrame:
    """The log table from classified lines: valid rows, partitioned by block and numbered."""
    valid = classified.where(F.col("reason").isNull()).drop("reason", "line")
    return assign_ids(partition_by_block(valid), block_col="__block", start=start).select(*LOG_COLUMNS)


@dataclass
class IngestResult:
    logs: DataFrame
    quarantine: DataFrame
    table_path: str
    quarantine_path: str
    #: The stored table's columns; promoted fields come after the core ones.
    schema: T.StructType = field(default_factory=lambda: LOG_SCHEMA)


def write_by_day(logs: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a log table partitioned by ``log_date`` (UTC day; NULL timestamps in a NULL day).

    Rows are gathered by day first, and adaptive execution splits large days
    and joins small ones, so a day has as many files as its size needs. A task
    keeps the files of its few days open side by side; otherwise Spark would
    sort whole records by day before writing, and spill them.
    """
    dated = logs.withColumn("log_date", F.to_date("timestamp"))
    with setting(logs.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_DAYS)):
        dated.hint("rebalance", F.col("log_date")).write.mode(mode).partitionBy("log_date").parquet(path)


def ingest_log_lines(
    spark: SparkSession,
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    field_mappings: DataFrame | None = None,
    mode: str = "errorifexists",
) -> IngestResult:
    """Parse ``lines`` (path, line_no, line) into the log table and the quarantine table.

    Both are written as Parquet, the log table by day; the written tables are
    returned read back.
    Fails when the input holds no line.
    """
    configure(spark)
    if lines.limit(1).count() == 0:
        raise ValueError("no input lines: nothing to ingest")
    mappings = read_field_mappings(field_mappings)
    classified = store_classified(classify_lines(lines.select("path", "line_no", "line"), mappings), new_work_dir(spark, "parsed"))
    (
        classified.where(F.col("reason").isNotNull())
        .select(F.col("source").alias("path"), "line_no", "reason", "line")
        .write.mode(mode).parquet(quarantine_path)
    )
    write_by_day(number_valid(classified), table_path, mode)
    return IngestResult(
        logs=read_log_table(spark, table_path),
        quarantine=spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path),
        table_path=table_path,
        quarantine_path=quarantine_path,
    )


def read_log_table(
    spark: SparkSession, path: str, since: dt.datetime | None = None, until: dt.datetime | None = None,
    schema: T.StructType = LOG_SCHEMA,
) -> DataFrame:
    """Open a stored log table.

    With ``since`` or ``until`` only the days between them are read: whole
    days, so the caller still filters by time, and no line without a timestamp.
    Parquet statistics skip nothing for TIMESTAMP_NTZ columns; days do.
    """
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("log_date", T.DateType())])).parquet(path)
    if since is not None:
        stored = stored.where(F.col("log_date") >= F.lit(since.date()))
    if until is not None:
        stored = stored.where(F.col("log_date") <= F.lit(until.date()))
    return stored.drop("log_date")


def build_log_frame(lines: DataFrame, mappings: list[FieldMapping]) -> DataFrame:
    """The log table as a lazy DataFrame, without writing it (for small inputs and tests)."""
    return number_valid(classify_lines(lines.select("path", "line_no", "line"), mappings))


def number_split_lines(tagged: DataFrame) -> DataFrame:
    """(path, line_no, line) from rows tagged with path, split start, a monotonic id and the line.

    Each split's rows are contiguous in one partition and in file order, so
    a line's position in its split is its id minus the split's first id. A
    running sum of split counts per file gives each split's first line
    number. The split table has one row per file split, so it is sent to the
    lines; a split holds megabytes of them, and no line has to be shuffled.
    """
    splits = tagged.groupBy("path", "__split").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__m").alias("__m0")
    )
    per_file = Window.partitionBy("path").orderBy("__split").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    splits = splits.select(
        "path", "__split", "__m0",
        (F.sum("__n").over(per_file) - F.col("__n")).alias("__before"),
    )
    return tagged.join(F.broadcast(splits), ["path", "__split"]).select(
        "path",
        (F.col("__before") + F.col("__m") - F.col("__m0") + 1).alias("line_no"),
        "line",
    )


def read_ndjson_files(spark: SparkSession, paths: list[str] | str, log: Column | None = None) -> DataFrame:
    """Read NDJSON files as (path, line_no, line), with 1-based line numbers per file.

    Where one log is kept in several files, ``log`` gives the log's path from
    the file's ``path``; lines are then numbered through its files in name order.

    Lines split on LF only, so CRs stay in the text for ``clean_line``. Line
    numbers come from per-split counts (``number_split_lines``); no file is
    read by one task. The scan is read twice (counts, then lines); a
    recomputed scan partition yields the same ids, so nothing is cached.
    """
    configure(spark)
    raw = spark.read.option("lineSep", "\n").text(paths)
    files = raw.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"))
    tagged = files.select(
        (F.col("path") if log is None else log).alias("path"),
        F.struct("path", "start").alias("__split"),
        F.monotonically_increasing_id().alias("__m"),
        F.col("value").alias("line"),
    )
    return number_split_lines(tagged)
