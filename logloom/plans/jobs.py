"""Jobs over a folder of input tables, one function per report or operation.

Each job takes ``(spark, tables_dir)``: the folder holds the input tables as
``<name>.parquet`` (``log_lines``, ``field_mappings``, ``layouts``,
``view_specs``, ``query_log``, ``array_files``, ...). Jobs that need the log
table use the stored table built once per folder (see ``tables``). Jobs that
write data write under the session's checkpoint folder, in a folder of their
own, and return what they wrote read back. Parameters default to the
everyday case and can be passed as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.json import with_json_fields
from ..functions.text import fixed_width, format_timestamp, value_to_string
from ..functions.time import DEFAULT_NOW, as_timestamp_literal
from ..operators import analytics, configurations, deployments, fields, filters, reports, timeline, times, views
from ..operators.filters import And, Contains, Eq, Filter, Gt, Gte, Lt, Lte, Match, Ne, Not, Or
from ..session import configure, new_work_dir
from ..sinks import files as sink_files
from ..sinks.search_index import SearchIndex
from ..sinks.store import LogStore
from ..sinks.tables import list_names, touch
from ..sinks.tiers import IncrementalLogTable, TieredLogTable
from ..sources import inferred, json_array, ndjson
from .tables import log_table, promoted_log_table, read_table, replace_log_table, stored_logs


def _logs(spark: SparkSession, tables_dir: str, since=None, until=None) -> DataFrame:
    configure(spark)
    return log_table(spark, tables_dir, since, until)


def _recent_days(spark: SparkSession, tables_dir: str, now, interval: dt.timedelta) -> DataFrame:
    """The log table from the day on that holds the time ``interval`` before ``now``."""
    return _logs(spark, tables_dir, since=as_timestamp_literal(now) - interval)


def _mappings(spark: SparkSession, tables_dir: str):
    return ndjson.read_field_mappings(read_table(spark, tables_dir, "field_mappings"))


# ---------------------------------------------------------------- ingest


def ingest_log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The canonical log table, parsed from ``log_lines`` and stored as Parquet."""
    return _logs(spark, tables_dir)


def line_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, line_no, id) of every valid line; ids are dense in file order."""
    return _logs(spark, tables_dir).select("source", "line_no", "id")


def load_raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, raw) of every valid line, aligned with the core columns."""
    return _logs(spark, tables_dir).select("id", "raw")


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, with the reason."""
    configure(spark)
    return stored_logs(spark, tables_dir).quarantine


def load_last_n(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """The last ``n`` valid lines in file order (0 = all), keeping their ids."""
    if n < 0:
        raise ValueError("n must not be negative")
    logs = _logs(spark, tables_dir)
    if n == 0:
        return logs
    total = logs.count()
    return logs.where(F.col("id") > F.lit(total - n))


def load_field_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per line: the service, the key names used for the core fields, and the values obtained."""
    logs = _logs(spark, tables_dir)
    mappings = _mappings(spark, tables_dir)
    service = ndjson.service_of(F.col("source"))
    keys = ndjson.chosen_keys(service, mappings)
    return logs.select(
        "id", service.alias("service"),
        keys["ts_key"].alias("ts_key"), keys["level_key"].alias("level_key"), keys["msg_key"].alias("msg_key"),
        "timestamp", "level", "message",
    )


def load_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id`` and one typed column per JSON key, inferred over all lines."""
    return inferred.load_inferred(_logs(spark, tables_dir))


def _load_arrays(spark: SparkSession, tables_dir: str) -> json_array.ArrayLoad:
    configure(spark)
    files = read_table(spark, tables_dir, "array_files")
    return json_array.load_json_array(spark, files, _mappings(spark, tables_dir), new_work_dir(spark, "array-elements"))


def load_json_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table from JSON-array export files; what is rejected is written to a quarantine table."""
    loaded = _load_arrays(spark, tables_dir)
    loaded.quarantine.write.parquet(new_work_dir(spark, "array-quarantine"))
    return loaded.logs


def json_array_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected array files and non-object elements."""
    return _load_arrays(spark, tables_dir).quarantine


def build_log_store(spark: SparkSession, tables_dir: str, layout: str = "requests", root: str | None = None) -> DataFrame:
    """Log files and array exports in one table by day, with a layout's fields as columns; what is rejected is quarantined."""
    configure(spark)
    store = LogStore(spark, root or new_work_dir(spark, "store"))
    lines, files = read_table(spark, tables_dir, "log_lines"), read_table(spark, tables_dir, "array_files")
    store.build(lines, files, _mappings(spark, tables_dir), _layout(spark, tables_dir, layout))
    return store.table()


def audit_log_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service how many times are missing, wrong, unreadable, out of order or late; rows without one are written out."""
    lines = read_table(spark, tables_dir, "log_lines")
    audit = times.audit_times(_logs(spark, tables_dir), lines, _mappings(spark, tables_dir))
    audit.untimed.write.parquet(new_work_dir(spark, "untimed"))
    return audit.services


def load_multi_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All services' and hosts' lines in one table, with the source file and service of each."""
    return _logs(spark, tables_dir).select("id", "source", ndjson.service_of(F.col("source")).alias("service"), "line_no")


def incremental_load(spark: SparkSession, tables_dir: str, cutoff=dt.datetime(2025, 3, 8)) -> DataFrame:
    """Load the files that started before ``cutoff``, then the rest, into one growing table.

    The second step is run twice to show that a re-run adds nothing.
    """
    configure(spark)
    lines = read_table(spark, tables_dir, "log_lines")
    mappings = read_table(spark, tables_dir, "field_mappings")
    first_seen = lines.groupBy("path").agg(F.min("written_at").alias("first_at"))
    early = first_seen.where(F.col("first_at") < F.lit(as_timestamp_literal(cutoff)).cast("timestamp_ntz"))
    table = IncrementalLogTable(spark, new_work_dir(spark, "incremental"))
    table.load(lines.join(early.select("path"), "path", "left_semi"), mappings)
    table.load(lines, mappings)
    table.load(lines, mappings)
    return table.table().select("id", "source", "line_no")


# ---------------------------------------------------------------- reports


def top_error_messages(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, hours: float = 24, k: int = 20) -> DataFrame:
    """The most frequent error messages of the last day."""
    return reports.top_error_messages(_recent_days(spark, tables_dir, now, dt.timedelta(hours=hours)), now=now, hours=hours, k=k)


def recent_errors(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, interval=dt.timedelta(hours=1), k: int = 100) -> DataFrame:
    """The latest error lines of the last hour with request context."""
    return reports.recent_errors(_recent_days(spark, tables_dir, now, interval), now=now, interval=interval, k=k)


def level_counts_by_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts per service and level."""
    return reports.level_counts_by_service(_logs(spark, tables_dir))


def errors_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error counts per service and UTC hour."""
    return reports.errors_by_hour(_logs(spark, tables_dir))


def slow_requests(spark: SparkSession, tables_dir: str, ms: float = 250) -> DataFrame:
    """Completed requests slower than ``ms`` milliseconds."""
    return reports.slow_requests(_logs(spark, tables_dir), ms=ms)


def compare_deployments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deployment's error rate, its change since the one before, and error messages never seen before."""
    return deployments.compare_deployments(_logs(spark, tables_dir))


def config_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settings added, removed or changed between one start of a service and the next in the same file."""
    return configurations.config_changes(_logs(spark, tables_dir))


def p95_latency_by_endpoint(spark: SparkSession, tables_dir: str, now=DEFAULT_NOW, interval=dt.timedelta(hours=1)) -> DataFrame:
    """Exact P95 request duration per endpoint over the last hour."""
    return reports.p95_latency_by_endpoint(_recent_days(spark, tables_dir, now, interval), now=now, interval=interval)


# ---------------------------------------------------------------- fields


def _layout(spark: SparkSession, tables_dir: str, name: str):
    return fields.read_layout(read_table(spark, tables_dir, "layouts"), name)


def promote_field(spark: SparkSession, tables_dir: str, field: str = "worker_id") -> DataFrame:
    """The log table with one more string column read from the raw records."""
    return fields.promote_field(_logs(spark, tables_dir), field)


def promote_layout(spark: SparkSession, tables_dir: str, layout: str = "requests") -> DataFrame:
    """``id`` and the columns a layout promotes."""
    logs = _logs(spark, tables_dir)
    promoted = fields.promote_layout(logs, _layout(spark, tables_dir, layout))
    added = [c for c in promoted.columns if c not in logs.columns]
    return promoted.select("id", *[F.col(f"`{c}`") for c in added])


def layout_project(spark: SparkSession, tables_dir: str, layout: str = "errors") -> DataFrame:
    """``id`` and a layout's visible columns, unformatted."""
    return fields.layout_project(_logs(spark, tables_dir), _layout(spark, tables_dir, layout))


def promote_typed(spark: SparkSession, tables_dir: str, field: str = "duration_ms", dtype: str = "double") -> DataFrame:
    """``id`` and one JSON field as a typed column."""
    return fields.promote_typed(_logs(spark, tables_dir), field, dtype)


def discover_fields(spark: SparkSession, tables_dir: str, promoted=None) -> DataFrame:
    """Every top-level key with its kinds and line counts."""
    return fields.discover_fields(_logs(spark, tables_dir), promoted)


def expand_json_fields(spark: SparkSession, tables_dir: str, layout: str = "default") -> DataFrame:
    """Full records with the layout's JSON-string fields parsed."""
    json_fields = [c.field for c in _layout(spark, tables_dir, layout) if c.json]
    return fields.expand_json_fields(_logs(spark, tables_dir), json_fields)


def _every_97th(logs: DataFrame) -> DataFrame:
    top = logs.agg(F.max("id")).collect()[0][0] or 0
    return logs.sparkSession.range(97, top + 98, 97).select(F.col("id"))


def get_record(spark: SparkSession, tables_dir: str, ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Full records of the requested ids (by default every 97th id); unknown ids are written to a table of errors."""
    logs = _logs(spark, tables_dir)
    if ids is None:
        wanted = _every_97th(logs)
    elif isinstance(ids, DataFrame):
        wanted = ids
    else:
        wanted = spark.createDataFrame([(int(i),) for i in ids], "id BIGINT")
    found, missing = fields.get_record(logs, wanted)
    missing.write.parquet(new_work_dir(spark, "unknown-ids"))
    return found


def get_record_errors(spark: SparkSession, tables_dir: str, ids: DataFrame | list[int] | None = None) -> DataFrame:
    """Requested ids (by default all of ``record_requests``) that are not in the log table."""
    if ids is None:
        ids = read_table(spark, tables_dir, "record_requests").select("line_id")
    elif not isinstance(ids, DataFrame):
        ids = spark.createDataFrame([(int(i),) for i in ids], "id BIGINT")
    return fields.get_record(_logs(spark, tables_dir), ids)[1].select("id")


def typed_values(spark: SparkSession, tables_dir: str, field: str = "mixed", kind: str = "int") -> DataFrame:
    """Strict typed reads of one JSON field with type errors."""
    return fields.typed_values(_logs(spark, tables_dir), field, kind)


def backfill_join(spark: SparkSession, tables_dir: str, field: str = "user_id") -> DataFrame:
    """A field copied from the separately stored raw table onto the core table by id."""
    logs = _logs(spark, tables_dir)
    base = new_work_dir(spark, "backfill")
    logs.drop("raw").write.parquet(f"{base}/core")
    logs.select("id", "raw").write.parquet(f"{base}/raw")
    core = spark.read.parquet(f"{base}/core")
    raw = spark.read.parquet(f"{base}/raw")
    return fields.backfill_join(core.select("id", "timestamp", "level", "message"), raw, field)


def open_with_layout(spark: SparkSession, tables_dir: str, layout: str = "default") -> DataFrame:
    """Load, promote the layout's fields and persist the table; return it read back."""
    logs = _logs(spark, tables_dir)
    promoted = fields.promote_layout(logs, _layout(spark, tables_dir, layout))
    path = new_work_dir(spark, "opened")
    promoted.write.parquet(path)
    return spark.read.schema(promoted.schema).parquet(path)


def auto_promote(spark: SparkSession, tables_dir: str, min_uses: int = 100, top: int = 10, query_log: DataFrame | None = None) -> DataFrame:
    """Fields to promote by query usage; the stored log table gets a new version with them promoted.

    Usage is counted in the folder's ``query_log``, or in the one given.
    """
    usage = analytics.field_usage(read_table(spark, tables_dir, "query_log") if query_log is None else query_log)
    chosen = analytics.auto_promote(usage, min_uses=min_uses, top=top)
    names = [r["field"] for r in chosen.collect()]
    # Fields promoted before keep their columns.
    logs = promoted_log_table(spark, tables_dir)
    safe = []
    for n in names:
        try:
            fields._check_names(logs.select(*[F.col(f"`{c}`") for c in logs.columns]), safe + [n])
            safe.append(n)
        except fields.PromotionError:
            continue
    replace_log_table(spark, tables_dir, fields.promote_fields(logs, safe))
    return chosen


def extract_json_fields(spark: SparkSession, tables_dir: str, keys=("request_id", "user_id", "duration_ms", "endpoint")) -> DataFrame:
    """``id`` and unpromoted JSON fields as text; the stored table is unchanged."""
    return fields.extract_fields(_logs(spark, tables_dir), list(keys))


def field_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct queries referencing each field."""
    return analytics.field_usage(read_table(spark, tables_dir, "query_log"))


# ---------------------------------------------------------------- filters


def filter_rows(spark: SparkSession, tables_dir: str, flt: Filter) -> DataFrame:
    """Rows of the log table matching a filter tree."""
    return filters.apply_filter(_logs(spark, tables_dir), flt)


def filter_eq(spark, tables_dir, field="user_id", value=42):
    """Rows whose field equals a value (default user_id = 42)."""
    return filter_rows(spark, tables_dir, Eq(field, value))


def filter_ne(spark, tables_dir, field="level", value="debug"):
    """Rows whose field differs from a value (default level <> 'debug')."""
    return filter_rows(spark, tables_dir, Ne(field, value))


def filter_gt(spark, tables_dir, field="user_id", value=10):
    """Rows whose field is greater than a value (default user_id > 10, as numbers)."""
    return filter_rows(spark, tables_dir, Gt(field, value))


def filter_gte(spark, tables_dir, field="status", value=500):
    """Rows whose field is at least a value (default status >= 500)."""
    return filter_rows(spark, tables_dir, Gte(field, value))


def filter_lt(spark, tables_dir, field="duration_ms", value=5.5):
    """Rows whose field is less than a value (default duration_ms < 5.5)."""
    return filter_rows(spark, tables_dir, Lt(field, value))


def filter_lte(spark, tables_dir, field="timestamp", value="2025-03-02T00:00:00Z"):
    """Rows whose field is at most a value (default timestamp <= 2025-03-02)."""
    return filter_rows(spark, tables_dir, Lte(field, value))


def filter_contains(spark, tables_dir, field="message", substring="timeout"):
    """Rows whose field contains a literal substring."""
    return filter_rows(spark, tables_dir, Contains(field, substring))


def filter_match(spark, tables_dir, field="deployment_id", pattern="^dep-00[1-3]$"):
    """Rows whose field matches a regular expression anywhere."""
    return filter_rows(spark, tables_dir, Match(field, pattern))


def filter_and(spark, tables_dir, children=None):
    """Rows matching every child filter (default: error lines after 2025-03-14)."""
    kids = children if children is not None else [Eq("level", "error"), Gt("timestamp", "2025-03-14T00:00:00Z")]
    return filter_rows(spark, tables_dir, And(*kids))


def filter_or(spark, tables_dir, children=None):
    """Rows matching any child filter (default: status 500 or 503, or level 'ERROR')."""
    kids = children if children is not None else [Eq("status", 500), Eq("status", 503), Eq("level", "ERROR")]
    return filter_rows(spark, tables_dir, Or(*kids))


def filter_not(spark, tables_dir, child=None):
    """Rows for which a filter is false (default: not worker_id = 'w-3')."""
    return filter_rows(spark, tables_dir, Not(child if child is not None else Eq("worker_id", "w-3")))


def filter_json_field(spark, tables_dir, key="deployment_id", value="dep-002"):
    """Rows whose never-promoted JSON key equals a text value."""
    logs = _logs(spark, tables_dir)
    parsed, f = with_json_fields(logs, [key])
    return parsed.where(f.text(key) == F.lit(value)).select(*logs.columns)


def filter_time_range(spark, tables_dir, lo=dt.datetime(2025, 3, 5), hi=dt.datetime(2025, 3, 6)):
    """Rows with lo < timestamp (<= hi when given)."""
    logs = _logs(spark, tables_dir, as_timestamp_literal(lo), None if hi is None else as_timestamp_literal(hi))
    cond = F.col("timestamp") > F.lit(as_timestamp_literal(lo)).cast("timestamp_ntz")
    if hi is not None:
        cond = cond & (F.col("timestamp") <= F.lit(as_timestamp_literal(hi)).cast("timestamp_ntz"))
    return logs.where(cond)


def filter_recent(spark, tables_dir, now=DEFAULT_NOW, interval=dt.timedelta(hours=1)):
    """Rows of the last ``interval`` before ``now`` (later timestamps match too)."""
    logs = _recent_days(spark, tables_dir, now, interval)
    since = as_timestamp_literal(now) - interval
    return logs.where(F.col("timestamp") > F.lit(since).cast("timestamp_ntz"))


def search_messages(spark, tables_dir, terms=("cache", "miss", "timeout"), mode="any"):
    """Full-text search on the message, ranked by matching terms."""
    return analytics.search_messages(_logs(spark, tables_dir), terms, mode)


def build_search_index(spark, tables_dir, path=None):
    """A stored word index of all messages, read back; ``SearchIndex.search`` answers searches from it."""
    index = SearchIndex(spark, path or new_work_dir(spark, "search-index"))
    index.write(_logs(spark, tables_dir))
    return index.entries()


def message_templates(spark, tables_dir):
    """Log messages grouped by template, so that messages that differ only in numbers and ids count as one."""
    return analytics.message_templates(_logs(spark, tables_dir))


def trace_service_graph(spark, tables_dir):
    """Which service follows which within a trace."""
    return analytics.trace_service_graph(_logs(spark, tables_dir))


# ---------------------------------------------------------------- views


def _saved(spark, tables_dir):
    return views.read_saved_views(read_table(spark, tables_dir, "view_specs"))


def set_view(spark, tables_dir, view_id: int = 1003):
    """A saved view over the whole table, with each row's position."""
    _, view = views.saved_view(_saved(spark, tables_dir), view_id)
    return views.set_view(_logs(spark, tables_dir), view)


def evaluate_view_specs(spark, tables_dir):
    """Matching row counts of every saved view, in one scan."""
    return views.evaluate_views(_logs(spark, tables_dir), _saved(spark, tables_dir))


def sort_view(spark, tables_dir, sorts=(("status", True), ("timestamp", False))):
    """Each row's position in a sort order."""
    return views.sort_view(_logs(spark, tables_dir), sorts)


def get_page(spark, tables_dir, view_ids=None):
    """Pages of saved views (by default every view with its own offset and size), from one scan."""
    saved = _saved(spark, tables_dir)
    if view_ids is not None:
        saved = [v for v in saved if v.view_id in set(view_ids)]
    return views.pages_of_views(_logs(spark, tables_dir), saved)


def page_keyset(spark, tables_dir, last_id: int = 0, size: int = 20):
    """The next page after ``last_id`` in id order."""
    return views.page_keyset(_logs(spark, tables_dir), last_id, size)


def view_summary(spark, tables_dir, view_id: int = 1003):
    """Columns, types and row count of a saved view."""
    _, view = views.saved_view(_saved(spark, tables_dir), view_id)
    return views.view_summary(_logs(spark, tables_dir), view)


# ---------------------------------------------------------------- report rendering


def format_timestamp_job(spark, tables_dir, pattern: str = "15:04:05.000"):
    """``id`` and the timestamp formatted with a Go layout."""
    logs = _logs(spark, tables_dir)
    return logs.select("id", format_timestamp(F.col("timestamp"), pattern).alias("ts_text"))


def value_to_string_job(spark, tables_dir):
    """Text forms of timestamp, level and message, NULL as ''."""
    logs = _logs(spark, tables_dir)
    return logs.select(
        "id",
        value_to_string(F.col("timestamp")).alias("timestamp_text"),
        value_to_string(F.col("level")).alias("level_text"),
        value_to_string(F.col("message")).alias("message_text"),
    )


def fixed_width_job(spark, tables_dir, width: int = 40):
    """``id`` and the message padded or cut to ``width`` characters."""
    logs = _logs(spark, tables_dir)
    return logs.select("id", fixed_width(value_to_string(F.col("message")), width).alias("cell"))


def render_layout_report(spark, tables_dir, layout: str = "default"):
    """A layout rendered as report text."""
    return fields.render_layout_report(_logs(spark, tables_dir), _layout(spark, tables_dir, layout))


def export_view_page(spark, tables_dir, layout: str = "default"):
    """Each saved view's page rendered with a layout and written as one CSV per view; read back."""
    saved = _saved(spark, tables_dir)
    logs = _logs(spark, tables_dir)
    pages = views.pages_of_views(logs, saved)
    cols = fields.read_layout(read_table(spark, tables_dir, "layouts"), layout)
    visible = [c.field for c in fields.visible_columns(cols)]
    rows = logs.join(pages, "id")
    rendered = fields.render_layout_report(rows, cols, keep=["view_id", "pos"])
    base = new_work_dir(spark, "view-pages")
    (
        rendered.select("view_id", "pos", *[F.col(f"`{c}`") for c in visible])
        .repartition("view_id").sortWithinPartitions("view_id", "pos")
        .write.partitionBy("view_id").options(**sink_files.CSV_OPTIONS).csv(base)
    )
    # A view whose page is empty has a file with the header alone.
    header = sink_files.csv_header(["pos", *visible])
    written = set(list_names(spark, base))
    for view in saved:
        if f"view_id={view.view_id}" not in written:
            touch(spark, f"{base}/view_id={view.view_id}/empty-page.csv", header)
    schema_cols = ", ".join(f"`{c}` STRING" for c in visible)
    back = (
        spark.read.schema(f"pos STRING, {schema_cols}, view_id BIGINT").options(**sink_files.CSV_OPTIONS)
        .option("multiLine", "true").csv(base)
    )
    return back.select(
        "view_id", F.col("pos").cast("bigint").alias("pos"),
        *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in visible],
    )


# ---------------------------------------------------------------- correlation


def correlate_traces(spark, tables_dir, seed=None):
    """Per trace: lines, services, first and last time, span."""
    return analytics.correlate_traces(_logs(spark, tables_dir), seed)


def correlate_linked_ids(spark, tables_dir):
    """Clusters of lines linked by shared request or trace ids."""
    return analytics.correlate_linked_ids(_logs(spark, tables_dir))


def request_response_spans(spark, tables_dir):
    """Request/response pairs by request id with the time between them."""
    return analytics.request_response_spans(_logs(spark, tables_dir))


def merge_timeline(spark, tables_dir):
    """The lines of all files in one order of time; lines without a time stay beside their neighbours."""
    configure(spark)
    return timeline.merge_timeline(read_table(spark, tables_dir, "log_lines"), _mappings(spark, tables_dir))


def error_context(spark, tables_dir, before: int = 5, after: int = 5):
    """Each error line with the lines around it in its file."""
    return timeline.error_context(_logs(spark, tables_dir), read_table(spark, tables_dir, "log_lines"), before, after)


def run_saved_query(spark, tables_dir, name: str = "levels_since", **params):
    """A named SQL template over the log table."""
    if not params and name == "levels_since":
        params = {"since": dt.datetime(2025, 3, 14)}
    return analytics.run_saved_query(spark, _logs(spark, tables_dir), name, **params)


# ---------------------------------------------------------------- sinks


def archive_parquet(spark, tables_dir, before=dt.datetime(2025, 3, 8)):
    """Rows older than ``before`` written to a Parquet archive and read back."""
    return sink_files.archive_parquet(_logs(spark, tables_dir), new_work_dir(spark, "archive"), before)


def partition_by_time(spark, tables_dir):
    """The table stored partitioned by UTC day, read back with ``log_date``."""
    return sink_files.partition_by_time(_logs(spark, tables_dir), new_work_dir(spark, "by-day"))


def cluster_by_field(spark, tables_dir, field: str = "request_id"):
    """The table rewritten clustered by one field, read back."""
    return sink_files.cluster_by_field(_logs(spark, tables_dir), new_work_dir(spark, "clustered"), field)


def export_csv(spark, tables_dir):
    """The table (without raw) exported as CSV and read back."""
    return sink_files.export_csv(_logs(spark, tables_dir), new_work_dir(spark, "csv"))


def export_json(spark, tables_dir):
    """The table exported as compressed NDJSON and read back."""
    return sink_files.export_json(_logs(spark, tables_dir), new_work_dir(spark, "json"), compression="gzip")


def export_raw_records(spark, tables_dir, view=None):
    """Raw records of a view (default: error lines) written one per line in id order; read back numbered."""
    logs = _logs(spark, tables_dir)
    selected = logs.where(reports.is_error(F.col("level"))) if view is None else filters.apply_filter(logs, view)
    path = new_work_dir(spark, "raw-export")
    sink_files.export_raw_records(selected, path)
    return sink_files.read_numbered_text(spark, path)


def archive_and_trim(spark, tables_dir, before=dt.datetime(2025, 3, 8)):
    """Move old rows from the live table to the archive (run twice: the re-run moves nothing)."""
    table = TieredLogTable(spark, new_work_dir(spark, "tiers"))
    table.create(_logs(spark, tables_dir))
    table.archive_and_trim(before)
    table.archive_and_trim(before)
    return table.tiers()
