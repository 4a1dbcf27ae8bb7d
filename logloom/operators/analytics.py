"""Cross-line analytics: trace correlation, linked-id clusters, spans, search, field usage."""

from __future__ import annotations

import logging
import re
import time
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.json import with_json_fields
from ..sources.ndjson import service_of
from .filters import Filter, apply_filter, parse_filter
from .graph import connected_components, dealt
from .views import with_position

CORE_COLUMNS = ("id", "source", "line_no", "timestamp", "level", "message", "raw")

log = logging.getLogger(__name__)


def correlate_traces(logs: DataFrame, seed: Filter | str | dict | None = None, key: str = "trace_id") -> DataFrame:
    """Per trace id: line count, distinct services, first and last time and the span.

    With a ``seed`` filter, only traces that have at least one matching line
    are kept (a semi join on the matching lines' trace ids). The aggregation
    is partial per task, so a trace that holds a third of all lines still
    costs one row per task before the shuffle.
    """
    parsed, fields = with_json_fields(logs, [key, "app_id"])
    lines = parsed.select(
        fields.text(key).alias("trace_id"),
        fields.text("app_id").alias("service"),
        "timestamp",
        *[F.col(c) for c in logs.columns if c not in ("timestamp",)],
    ).where(F.col("trace_id").isNotNull())
    if seed is not None:
        flt = seed if isinstance(seed, Filter) else parse_filter(seed)
        if not (flt.op == "and" and not flt.children):
            seeded = apply_filter(lines, flt).select("trace_id").distinct()
            lines = lines.join(seeded, "trace_id", "left_semi")
    out = lines.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("service").alias("n_services"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    span = F.unix_micros(F.col("last_ts").cast("timestamp")) - F.unix_micros(F.col("first_ts").cast("timestamp"))
    return out.withColumn("span_us", span.cast("bigint"))


def request_response_spans(logs: DataFrame) -> DataFrame:
    """Pair each request line with its earliest response by request id.

    Requests are lines with message 'request received', responses lines with
    'request completed'; both need a request id and a timestamp. Kept: ids
    with exactly one request and at least one response. One aggregation on
    the request id; the earliest response (ties: lowest id) is a ``min`` over
    a (timestamp, id, status) struct.
    """
    msgs = logs.where(F.col("message").isin("request received", "request completed") & F.col("timestamp").isNotNull())
    parsed, fields = with_json_fields(msgs.select("id", "timestamp", "message", "raw"), ["request_id", "status"])
    lines = parsed.select(
        "id", "timestamp",
        (F.col("message") == "request received").alias("is_req"),
        fields.text("request_id").alias("request_id"),
        fields.text("status").alias("status"),
    ).where(F.col("request_id").isNotNull())
    agg = lines.groupBy("request_id").agg(
        F.count_if("is_req").alias("n_req"),
        F.min(F.when(F.col("is_req"), F.col("timestamp"))).alias("request_ts"),
        F.min(F.when(~F.col("is_req"), F.struct("timestamp", "id", "status"))).alias("first_resp"),
    )
    kept = agg.where((F.col("n_req") == 1) & F.col("first_resp").isNotNull())
    response_ts = F.col("first_resp.timestamp")
    span = F.unix_micros(response_ts.cast("timestamp")) - F.unix_micros(F.col("request_ts").cast("timestamp"))
    return kept.select(
        "request_id", "request_ts", response_ts.alias("response_ts"),
        span.cast("bigint").alias("span_us"), F.col("first_resp.status").alias("status"),
    )


def correlate_linked_ids(logs: DataFrame, keys: tuple[str, ...] = ("request_id", "trace_id")) -> DataFrame:
    """Clusters of lines linked transitively by any shared key value.

    Lines are nodes; two lines are linked when they share a non-NULL value of
    any key. Components are found on the much smaller graph of key values:
    every distinct value gets a numeric node id, and a line with several
    keys links its values by an edge. ``graph.connected_components`` finds
    the components in O(log^2 n) rounds of joins and aggregations. Each
    line's cluster is then the smallest line id in its component. No group
    of lines is gathered into one task and no pairs of lines are formed.

    Output: one row per line with at least one key, ``id`` and ``cluster``.
    """
    parsed, fields = with_json_fields(logs.select("id", "raw"), list(keys))
    tagged = [F.when(fields.text(k).isNotNull(), F.concat(F.lit(f"{i}:"), fields.text(k))) for i, k in enumerate(keys)]
    lines = parsed.select("id", F.filter(F.array(*tagged), lambda x: x.isNotNull()).alias("vals")).where(
        F.size("vals") > 0
    ).checkpoint()
    values = (
        lines.select(F.explode("vals").alias("v")).distinct()
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    memberships = lines.select("id", F.explode("vals").alias("v")).join(values, "v").select("id", "node")
    pairs = lines.where(F.size("vals") > 1).select(
        F.col("vals")[0].alias("va"), F.explode(F.slice("vals", 2, len(keys))).alias("vb")
    ).where(F.col("va") != F.col("vb")).distinct()
    edges = (
        pairs.join(values.select(F.col("v").alias("va"), F.col("node").alias("a")), "va")
        .join(values.select(F.col("v").alias("vb"), F.col("node").alias("b")), "vb")
        .select("a", "b")
    )
    components = connected_components(edges)
    labelled = memberships.join(components, "node", "left").select(
        "id", F.coalesce("component", "node").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("id").alias("cluster"))
    return labelled.join(dealt(smallest), "component").groupBy("id").agg(F.min("cluster").alias("cluster"))


TOKEN_PATTERN = r"[^\p{L}\p{Nd}]+"


def fold_terms(terms) -> list[str]:
    """The distinct tokens of search terms, lower-cased."""
    out = []
    for t in terms:
        for tok in re.split(r"[^\w]+|_", str(t).lower()):
            if tok and tok not in out:
                out.append(tok)
    return out


def search_messages(logs: DataFrame, terms=("cache", "miss", "timeout"), mode: str = "any") -> DataFrame:
    """Full-text search on ``message`` by whole case-folded tokens, ranked by matching terms.

    Tokens are maximal runs of letters and digits, lower-cased. ``hits`` is
    the number of distinct terms present; ``rank`` is the dense rank of hits,
    highest first, computed over the few distinct hit counts rather than over
    all rows.
    """
    folded = fold_terms(terms)
    tokens = F.array_distinct(F.split(F.lower(F.col("message")), TOKEN_PATTERN))
    term_arr = F.array(*[F.lit(t) for t in folded]) if folded else F.array().cast("array<string>")
    found = logs.where(F.col("message").isNotNull()).select("id", "message")
    if not any(c in t for t in folded for c in "σς"):
        # Cheap to test, and most messages hold no term. A sigma is lower-cased by what follows it.
        held = [F.contains(F.lower("message"), F.lit(t)) for t in folded]
        found = found.where(reduce(or_, held, F.lit(False)))
    return ranked_hits(found.select("id", "message", F.size(F.array_intersect(tokens, term_arr)).alias("hits")), len(folded), mode)


def ranked_hits(scored: DataFrame, terms: int, mode: str) -> DataFrame:
    """Rows whose ``hits`` fulfil the mode, with the dense rank of their hits, highest first."""
    if mode not in ("any", "all"):
        raise ValueError("mode must be 'any' or 'all'")
    matched = scored.where(F.col("hits") >= max(terms if mode == "all" else 1, 1)).withColumn("hits", F.col("hits").cast("int"))
    # At most one rank for each number of terms.
    counts = matched.groupBy("hits").count()
    ranks = F.broadcast(counts.select("hits", F.dense_rank().over(Window.orderBy(F.desc("hits"))).cast("int").alias("rank")))
    return matched.join(ranks, "hits").select(*[c for c in matched.columns if c != "hits"], "hits", "rank")


# Field usage stated in SQL over the query-log table, as an independent check.
FIELD_USAGE_SQL = """
SELECT field, count(*) AS n
FROM (
  SELECT DISTINCT query_id, f AS field
  FROM (SELECT query_id, unnest(fields) AS f FROM query_log)
  WHERE f IS NOT NULL
)
GROUP BY field
"""

# The automatic promotion choice in SQL: used at least 100 times, the ten most used.
AUTO_PROMOTE_SQL = """
WITH usage AS (
  SELECT field, count(*) AS n
  FROM (
    SELECT DISTINCT query_id, f AS field
    FROM (SELECT query_id, unnest(fields) AS f FROM query_log)
    WHERE f IS NOT NULL
  )
  GROUP BY field
),
chosen AS (
  SELECT field, n FROM usage
  WHERE n >= 100 AND field NOT IN ('id', 'source', 'line_no', 'timestamp', 'level', 'message', 'raw')
  ORDER BY n DESC, field
  LIMIT 10
)
SELECT field, n, CAST(row_number() OVER (ORDER BY n DESC, field) AS INTEGER) AS rank FROM chosen
"""


def field_usage(query_log: DataFrame) -> DataFrame:
    """How many distinct queries reference each field (NULL names ignored, repeats counted once)."""
    pairs = (
        query_log.select("query_id", F.explode("fields").alias("field"))
        .where(F.col("field").isNotNull())
        .distinct()
    )
    return pairs.groupBy("field").agg(F.count(F.lit(1)).alias("n"))


def auto_promote(usage: DataFrame, min_uses: int = 100, top: int = 10, exclude=CORE_COLUMNS) -> DataFrame:
    """Fields to promote: used at least ``min_uses`` times, the ``top`` most used, not already columns."""
    chosen = (
        usage.where((F.col("n") >= min_uses) & ~F.col("field").isin(list(exclude)))
        .orderBy(F.desc("n"), F.asc("field"))
        .limit(top)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("field")))
    return chosen.select("field", "n", rank.cast("int").alias("rank"))


# Named, parameterised SQL over the log table; ``{logs}`` is the table and
# ``:name`` a bound parameter.
SAVED_QUERIES = {
    "levels_since": (
        "SELECT level, count(*) AS n FROM {logs} WHERE timestamp > :since GROUP BY level"
    ),
    "messages_like": (
        "SELECT id, timestamp, level, message FROM {logs} WHERE message LIKE :pattern"
    ),
    "lines_between": (
        "SELECT id, source, line_no, timestamp, level, message FROM {logs} "
        "WHERE timestamp > :lo AND timestamp <= :hi"
    ),
    "service_levels": (
        "SELECT try_parse_json(raw):app_id::string AS service, level, count(*) AS n "
        "FROM {logs} GROUP BY 1, 2"
    ),
}


def run_saved_query(spark: SparkSession, logs: DataFrame, name: str, templates=None, **params) -> DataFrame:
    """Run a named SQL template over the log table with bound parameters."""
    table = dict(SAVED_QUERIES if templates is None else templates)
    if name not in table:
        raise KeyError(f"no saved query {name!r}")
    return spark.sql(table[name], args=params, logs=logs)


def message_templates(logs: DataFrame) -> DataFrame:
    """Messages reduced to templates: words with a digit become ``<*>``, and one space joins words."""
    words = F.filter(F.split("message", r"[ \t\r\n]+"), lambda w: w != "")
    template = F.array_join(F.transform(words, lambda w: F.when(w.rlike("[0-9]"), F.lit("<*>")).otherwise(w)), " ")
    return logs.where(F.col("message").isNotNull()).groupBy(template.alias("template")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.countDistinct("message").alias("n_messages"),
        F.countDistinct(service_of(F.col("source"))).alias("n_services"),
        F.count_if(F.coalesce(F.lower("level") == "error", F.lit(False))).alias("n_errors"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.min("id").alias("example_id"),
    )


def trace_service_graph(logs: DataFrame) -> DataFrame:
    """How often one service follows another within a trace, with traces, errors and the mean gap.

    All lines are numbered in (trace, time, id) order by one parallel sort,
    and each line meets the next by its number, so a trace of any size is
    spread over many tasks.
    """
    parsed, r = with_json_fields(logs.where(F.col("timestamp").isNotNull()), ["trace_id", "app_id"])
    lines = parsed.select(
        "id", "timestamp", r.text("trace_id").alias("trace"), r.text("app_id").alias("service"),
        F.coalesce(F.lower("level") == "error", F.lit(False)).alias("failed"),
    ).where("trace is not null and service is not null")
    placed = with_position(lines, [F.col("trace"), F.col("timestamp"), F.col("id")])
    later = placed.select(
        (F.col("pos") - 1).alias("pos"), F.col("trace").alias("later_trace"), F.col("service").alias("to_service"),
        F.col("timestamp").alias("later"), F.col("failed").alias("later_failed"),
    )
    hops = placed.join(later, "pos").where("trace = later_trace and service != to_service")
    gap = F.unix_micros(F.col("later").cast("timestamp")) - F.unix_micros(F.col("timestamp").cast("timestamp"))
    return hops.groupBy(F.col("service").alias("from_service"), "to_service").agg(
        F.count(F.lit(1)).alias("n_hops"), F.countDistinct("trace").alias("n_traces"),
        F.count_if("later_failed").alias("n_errors"), F.avg(gap).alias("avg_gap_us"),
    )
