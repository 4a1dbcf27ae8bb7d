"""Views: a filter tree plus a sort list, applied to the whole log table.

A view is lazy; many can exist at once, and each always starts from the
whole table. Positions in a view's order are computed in parallel: the rows
are range-partitioned and sorted on the view's keys (ties broken by the
unique id, so the order is total), each partition is counted, and a running
sum over the partition counts gives every partition's first position.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import new_work_dir
from .filters import Filter, FilterError, FieldResolver, compile_filter, parse_filter, prepare
from .ids import partition_count


@dataclass(frozen=True)
class Sort:
    """One sort key: a field name and its direction."""

    field: str
    desc: bool = False


@dataclass(frozen=True)
class View:
    """A filter tree and a sort list."""

    filter: Filter = field(default_factory=Filter)
    sorts: tuple[Sort, ...] = ()

    @staticmethod
    def of(filter_spec, sorts=()) -> "View":
        flt = filter_spec if isinstance(filter_spec, Filter) else parse_filter(filter_spec)
        parsed = []
        for s in sorts or ():
            if isinstance(s, Sort):
                parsed.append(s)
            elif isinstance(s, dict):
                parsed.append(Sort(s["field"], bool(s.get("desc") or False)))
            else:
                parsed.append(Sort(s[0], bool(s[1])))
        return View(flt, tuple(parsed))

    def fields(self) -> list[str]:
        out = list(self.filter.fields())
        for s in self.sorts:
            if s.field not in out:
                out.append(s.field)
        return out


def sort_key(r: FieldResolver, s: Sort) -> Column:
    """Sort expression: timestamp and id keep their type, other fields compare as text."""
    if r.is_column(s.field) and s.field in ("timestamp", "id"):
        c = r.column(s.field)
    else:
        c = r.text(s.field)
    return c.desc_nulls_last() if s.desc else c.asc_nulls_last()


def order_columns(r: FieldResolver, sorts) -> list[Column]:
    return [sort_key(r, s) for s in sorts] + [F.col("id").asc()]


def _order_values(r: FieldResolver, sorts) -> list[tuple[str, Column, bool]]:
    """Materialisable sort values: (name, value, desc)."""
    out = []
    for i, s in enumerate(sorts):
        if r.is_column(s.field) and s.field in ("timestamp", "id"):
            v = r.column(s.field)
        else:
            v = r.text(s.field)
        out.append((f"__k{i}", v, s.desc))
    return out


def filtered_with_keys(logs: DataFrame, view: View) -> tuple[DataFrame, list[Column]]:
    """Rows of the view with its sort values as columns, and the ordering over them."""
    parsed, r = prepare(logs, view.fields())
    cond = compile_filter(view.filter, r)
    keys = _order_values(r, view.sorts)
    staged = parsed.where(cond) if not (view.filter.op == "and" and not view.filter.children) else parsed
    staged = staged.select(*[F.col(f"`{c}`") for c in logs.columns], *[v.alias(n) for n, v, _ in keys])
    order = [F.col(n).desc_nulls_last() if d else F.col(n).asc_nulls_last() for n, _, d in keys]
    return staged, order + [F.col("id").asc()]


def with_position(df: DataFrame, order: list[Column], name: str = "pos", keep: list[str] | None = None) -> DataFrame:
    """Add the 1-based position of each row in ``order`` (a total order), in parallel.

    Rows are range-partitioned on sampled bounds, into partitions small enough
    to be sorted in memory; a monotonically increasing id then numbers the rows
    inside each partition.
    The sorted rows are stored once, because another run of the sort may draw
    other bounds; the partition counts (one row per partition) and the result
    are both read from that copy. ``keep`` names the columns to store.
    """
    spark = df.sparkSession
    columns = [F.col(f"`{c}`") for c in (keep or df.columns)]
    dealt = df.repartitionByRange(partition_count(df), *order).sortWithinPartitions(*order)
    ordered = dealt.select(*columns, F.monotonically_increasing_id().alias("__row"))
    path = new_work_dir(spark, "sorted")
    ordered.write.parquet(path)
    rows = spark.read.schema(ordered.schema).parquet(path).withColumn("__part", F.shiftright("__row", 33))
    counts = rows.groupBy("__part").agg(F.count(F.lit(1)).alias("__size"), F.min("__row").alias("__first"))
    running = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shifts = counts.select("__part", (F.sum("__size").over(running) - F.col("__size") - F.col("__first") + 1).alias("__shift"))
    # One row per partition of the sort.
    return rows.join(F.broadcast(shifts), "__part").select(*columns, (F.col("__row") + F.col("__shift")).cast("bigint").alias(name))


def set_view(logs: DataFrame, view: View) -> DataFrame:
    """All rows of the view with ``pos``, their 1-based position in its order."""
    staged, order = filtered_with_keys(logs, view)
    positioned = with_position(staged, order)
    return positioned.select(*[F.col(f"`{c}`") for c in logs.columns], "pos")


def sort_view(logs: DataFrame, sorts) -> DataFrame:
    """``id`` and ``pos`` of every row in the order of ``sorts``."""
    return set_view(logs, View.of(None, sorts)).select("id", "pos")


def get_page(logs: DataFrame, view: View, offset: int, size: int) -> DataFrame:
    """Rows at positions offset+1 .. offset+size of the view: all columns plus ``pos``."""
    if offset < 0 or size < 0:
        raise ValueError("offset and size must not be negative")
    cols = [F.col(f"`{c}`") for c in logs.columns]
    staged, order = filtered_with_keys(logs, view)
    if size == 0:
        return staged.select(*cols, F.lit(None).cast("bigint").alias("pos")).limit(0)
    page = with_position(staged, order, keep=["id"]).where((F.col("pos") > offset) & (F.col("pos") <= offset + size))
    return logs.join(page, "id").select(*cols, "pos")


def page_keyset(logs: DataFrame, last_id: int = 0, size: int = 20) -> DataFrame:
    """The next ``size`` rows after ``last_id`` in id order; the id bound reaches the Parquet scan."""
    if size < 0:
        raise ValueError("size must not be negative")
    return logs.where(F.col("id") > F.lit(last_id)).orderBy("id").limit(size)


def view_summary(logs: DataFrame, view: View) -> DataFrame:
    """Columns of the view (without ``raw``) with their types, and the view's row count."""
    spark = logs.sparkSession
    staged, _ = filtered_with_keys(logs, View(view.filter, ()))
    row_count = staged.count()
    cols = [f for f in logs.schema.fields if f.name != "raw"]
    return spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), row_count) for i, f in enumerate(cols)],
        "position INT, name STRING, type STRING, row_count BIGINT",
    )


@dataclass(frozen=True)
class SavedView:
    view_id: int
    name: str
    filter_text: str
    sorts: tuple
    page_offset: int
    page_size: int


MAX_SAVED_VIEWS = 100_000


def read_saved_views(view_specs: DataFrame) -> list[SavedView]:
    """Collect the saved-view configuration table (bounded in size)."""
    rows = view_specs.limit(MAX_SAVED_VIEWS + 1).collect()
    if len(rows) > MAX_SAVED_VIEWS:
        raise ValueError(f"more than {MAX_SAVED_VIEWS} saved views")
    out = []
    for r in rows:
        sorts = tuple((s["field"], bool(s["desc"])) for s in (r["sorts"] or []))
        out.append(SavedView(int(r["view_id"]), r["name"], r["filter"], sorts, int(r["page_offset"]), int(r["page_size"])))
    return sorted(out, key=lambda v: v.view_id)


def saved_view(views: list[SavedView], view_id: int) -> tuple[SavedView, View]:
    for v in views:
        if v.view_id == view_id:
            return v, View.of(v.filter_text, v.sorts)
    raise KeyError(f"no saved view {view_id}")


def _equal_values(flt: Filter, schema: T.StructType) -> tuple[tuple[str, str], ...] | None:
    """(field, text) pairs if the filter asks for nothing but these texts, one per field; else None."""
    times = {f.name for f in schema.fields if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))}
    leaves = flt.children if flt.op == "and" else (flt,)
    if not leaves or any(x.op != "eq" or not isinstance(x.value, str) or x.field in times for x in leaves):
        return None
    pairs = tuple(sorted({(x.field, x.value) for x in leaves}))
    return pairs if len({name for name, _ in pairs}) == len(pairs) else None


def _looked_up_counts(logs: DataFrame, wanted: dict[int, tuple[tuple[str, str], ...]]) -> DataFrame:
    """(number, n_rows) of views that ask for given texts; each row of the log looks up the views it matches.

    A row makes one key for every set of fields that views use together, and
    keys that no view asks for drop out at once. So the work of a row depends on
    the number of such sets, not on the number of views.
    """
    sets = {names: i for i, names in enumerate(sorted({tuple(name for name, _ in pairs) for pairs in wanted.values()}))}
    parsed, r = prepare(logs, sorted({name for names in sets for name in names}))
    keys = [F.struct(F.lit(i).alias("fields"), F.array(*[r.text(name) for name in names]).alias("texts")) for names, i in sets.items()]
    rows = parsed.select(F.explode(F.array(*keys)).alias("key")).select("key.*")
    index = logs.sparkSession.createDataFrame(
        [(number, sets[tuple(name for name, _ in pairs)], [text for _, text in pairs]) for number, pairs in wanted.items()],
        "number INT, fields INT, texts ARRAY<STRING>",
    )
    # The number of saved views is bounded when they are read.
    asked = F.broadcast(index.select("fields", "texts").distinct())
    counts = rows.join(asked, ["fields", "texts"]).groupBy("fields", "texts").agg(F.count(F.lit(1)).alias("n"))
    return index.join(counts, ["fields", "texts"], "left").select("number", F.coalesce("n", F.lit(0)).alias("n_rows"))


def _compiled_counts(logs: DataFrame, filters: dict[int, Filter]) -> DataFrame:
    """(number, n_rows) of any views, as one aggregate over one parse of the JSON fields they need."""
    parsed, r = prepare(logs, list(dict.fromkeys(name for flt in filters.values() for name in flt.fields())))
    counts = parsed.agg(*[F.count_if(F.coalesce(compile_filter(flt, r), F.lit(False))).alias(f"v{i}") for i, flt in filters.items()])
    stack = ", ".join(f"{i}, v{i}" for i in filters)
    return counts.selectExpr(f"stack({len(filters)}, {stack}) as (number, n_rows)")


def evaluate_views(logs: DataFrame, views: list[SavedView], at_once: int = 500) -> DataFrame:
    """(view_id, name, n_rows, error): the number of rows that each view matches, counted in one job.

    Up to ``at_once`` filters are compiled into one aggregate, which takes one
    scan. If there are more views, those that only ask for given texts are looked
    up by field and text in one more scan, however many they are, and the others
    are compiled in groups.
    """
    spark = logs.sparkSession
    filters: dict[int, Filter] = {}
    named = []
    for number, view in enumerate(views):
        error = None
        try:
            filters[number] = parse_filter(view.filter_text)
        except FilterError as e:
            error = str(e)
        named.append((number, view.view_id, view.name, error))
    parts = []
    if len(filters) > at_once:
        wanted = {number: pairs for number, flt in filters.items() if (pairs := _equal_values(flt, logs.schema))}
        if wanted:
            parts.append(_looked_up_counts(logs, wanted))
        filters = {number: flt for number, flt in filters.items() if number not in wanted}
    numbers = list(filters)
    for start in range(0, len(numbers), at_once):
        parts.append(_compiled_counts(logs, {number: filters[number] for number in numbers[start : start + at_once]}))
    counts = reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], "number INT, n_rows BIGINT")
    found = spark.createDataFrame(named, "number INT, view_id BIGINT, name STRING, error STRING")
    return found.join(counts, "number", "left").select("view_id", "name", "n_rows", "error")


def _sort_text(r: FieldResolver, s: Sort) -> Column:
    """A sort value as text that sorts as the value does, so that keys of all views fit one column.

    Values are written in hexadecimal, with the digits reversed for a
    descending key. A closing mark makes shorter values sort before longer
    ones that start alike (after them if descending). NULL comes last.
    """
    if r.is_column(s.field) and s.field in ("timestamp", "id"):
        value = r.column(s.field)
        number = F.unix_micros(value.cast("timestamp")) if s.field == "timestamp" else value.cast("bigint")
        digits = F.lpad(F.hex(number.bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    else:
        digits = F.hex(r.text(s.field))
    if s.desc:
        digits = F.translate(digits, "0123456789ABCDEF", "FEDCBA9876543210")
    return F.coalesce(F.concat(F.lit("0"), digits, F.lit("~" if s.desc else " ")), F.lit("1"))


#: Pages that end by this position are found without sorting whole views.
#: Spark cuts each task's rows to the first ones of a window only up to 1000.
NEAR = 1000


def _ordered_matches(logs: DataFrame, pages: list[tuple[SavedView, View]]) -> DataFrame:
    """(id, view_id, key): for every row of the table one row for each view that it matches, with its sort key as text."""
    parsed, r = prepare(logs, list(dict.fromkeys(n for _, v in pages for n in v.fields())))
    matches = [
        F.when(compile_filter(v.filter, r), F.struct(
            F.lit(sv.view_id).cast("bigint").alias("view_id"), F.concat(F.lit(""), *[_sort_text(r, s) for s in v.sorts]).alias("key")
        ))
        for sv, v in pages
    ]
    return parsed.select("id", F.explode(F.array_compact(F.array(*matches))).alias("match")).select("id", "match.view_id", "match.key")


def _near_positions(logs: DataFrame, pages: list[tuple[SavedView, View]]) -> DataFrame:
    """(view_id, id, pos) of the first rows of each view; each task gives only its own first ones to the others."""
    last = max(sv.page_offset + sv.page_size for sv, _ in pages)
    place = F.row_number().over(Window.partitionBy("view_id").orderBy("key", "id"))
    return _ordered_matches(logs, pages).select("view_id", "id", place.alias("pos")).where(F.col("pos") <= last)


def _all_positions(logs: DataFrame, pages: list[tuple[SavedView, View]]) -> DataFrame:
    """(view_id, id, pos) of all rows of each view, from one parallel sort by view and key."""
    placed = with_position(_ordered_matches(logs, pages), [F.col("view_id"), F.col("key"), F.col("id")], "__at", keep=["view_id", "id"])
    # One row per saved view.
    first = placed.groupBy("view_id").agg(F.min("__at").alias("__start"))
    return placed.join(F.broadcast(first), "view_id").select("view_id", "id", (F.col("__at") - F.col("__start") + 1).alias("pos"))


def pages_of_views(logs: DataFrame, saved: list[SavedView]) -> DataFrame:
    """(view_id, pos, id) of every saved view's page.

    Pages near the start of their views come from one scan. Of the others, the
    views' rows are counted first, and only views that reach their page are
    sorted in full, all in one sort.
    """
    spark = logs.sparkSession
    pages = []
    for sv in saved:
        try:
            view = View.of(sv.filter_text, sv.sorts)
        except FilterError:
            continue
        if sv.page_size:
            pages.append((sv, view))
    near = [(sv, v) for sv, v in pages if sv.page_offset + sv.page_size <= NEAR]
    far = [(sv, v) for sv, v in pages if sv.page_offset + sv.page_size > NEAR]
    if far:
        sizes = {r.number: r.n_rows for r in _compiled_counts(logs, {i: v.filter for i, (_, v) in enumerate(far)}).collect()}
        far = [page for i, page in enumerate(far) if sizes[i] > page[0].page_offset]
    parts = [find(logs, group) for find, group in ((_near_positions, near), (_all_positions, far)) if group]
    if not parts:
        return spark.createDataFrame([], "view_id BIGINT, pos BIGINT, id BIGINT")
    bounds = spark.createDataFrame(
        [(sv.view_id, sv.page_offset, sv.page_size) for sv, _ in [*near, *far]], "view_id BIGINT, __offset BIGINT, __size BIGINT"
    )
    placed = reduce(DataFrame.unionByName, parts).join(F.broadcast(bounds), "view_id")
    inside = (F.col("pos") > F.col("__offset")) & (F.col("pos") - F.col("__offset") <= F.col("__size"))
    return placed.where(inside).select("view_id", F.col("pos").cast("bigint").alias("pos"), "id")
