"""Field operators: promotion, layouts, typed reads, discovery and record fetch.

Promotion appends a STRING column filled from the top-level JSON key of the
same name. All promoted fields of one call are read with a single parse of
``raw``. Promoting a name that is already a column changes nothing; a name
that differs from an existing column only by case is rejected, because Spark
column names are case-insensitive while JSON keys are not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import variant_kind, variant_text, with_json_fields
from ..functions.text import fixed_width, format_timestamp, value_to_string

CORE_FIELDS = ("id", "source", "line_no", "timestamp", "level", "message", "raw")


class PromotionError(ValueError):
    """A field name that cannot become a column."""


def _check_names(df: DataFrame, names: list[str]) -> list[str]:
    existing = {c: c for c in df.columns}
    lowered = {c.lower(): c for c in df.columns}
    new: list[str] = []
    seen_lower: dict[str, str] = {}
    for n in names:
        if n in existing or n in new:
            continue
        if n.lower() in lowered:
            raise PromotionError(f"{n!r} differs from column {lowered[n.lower()]!r} only by case")
        if n.lower() in seen_lower:
            raise PromotionError(f"{n!r} differs from {seen_lower[n.lower()]!r} only by case")
        seen_lower[n.lower()] = n
        new.append(n)
    return new


def promote_fields(df: DataFrame, names: list[str], raw: str = "raw") -> DataFrame:
    """Append one STRING column per new name, read from ``raw`` in one parse."""
    new = _check_names(df, list(names))
    if not new:
        return df
    parsed, fields = with_json_fields(df, new, raw)
    return parsed.select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[fields.text(n).alias(n) for n in new],
    )


def promote_field(df: DataFrame, name: str, raw: str = "raw") -> DataFrame:
    """Append column ``name`` = text of JSON key ``name``; idempotent."""
    return promote_fields(df, [name], raw)


def promote_typed(df: DataFrame, name: str, dtype: str = "double", raw: str = "raw") -> DataFrame:
    """``id`` and ``name`` as a typed column read from JSON key ``name``.

    A JSON number converts to the type (a fractional number gives NULL for
    integer types); a JSON string converts when its text is a valid literal
    of the type; any other kind, JSON null, an absent key or a failed
    conversion gives NULL.
    """
    target = T._parse_datatype_string(dtype) if isinstance(dtype, str) else dtype
    parsed, fields = with_json_fields(df.select("id", raw), [name], raw)
    v = fields.variant(name)
    kind = fields.kind(name)
    schema = F.schema_of_variant(v)
    if isinstance(target, T.IntegralType):
        integral = schema.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | (
            schema.startswith("DECIMAL(") & schema.endswith(",0)")
        )
        as_number = F.when(integral, F.try_variant_get(v, "$", target.simpleString()))
    else:
        as_number = F.try_variant_get(v, "$", target.simpleString())
    value = (
        F.when(kind == "number", as_number)
        .when(kind == "string", variant_text(v).try_cast(target))
    )
    return parsed.select("id", value.cast(target).alias(name))


def extract_fields(df: DataFrame, names: list[str], raw: str = "raw") -> DataFrame:
    """``id`` and the text of each JSON key in ``names``; the table is unchanged."""
    parsed, fields = with_json_fields(df.select("id", raw), names, raw)
    return parsed.select("id", *[fields.text(n).alias(n) for n in fields.keys])


@dataclass(frozen=True)
class LayoutColumn:
    """One column of a display layout."""

    field: str
    width: int = 0
    format: str | None = None
    hidden: bool = False
    demote: bool = False
    json: bool = False


MAX_LAYOUT_COLUMNS = 10_000


def read_layout(layouts: DataFrame, name: str) -> list[LayoutColumn]:
    """The columns of one layout in position order (copies of a position count once)."""
    rows = (
        layouts.where(F.col("layout_name") == name)
        .dropDuplicates(["layout_name", "position"])
        .orderBy("position")
        .limit(MAX_LAYOUT_COLUMNS + 1)
        .collect()
    )
    if len(rows) > MAX_LAYOUT_COLUMNS:
        raise ValueError(f"layout {name!r} has more than {MAX_LAYOUT_COLUMNS} columns")
    if not rows:
        raise KeyError(f"no layout named {name!r}")
    return [
        LayoutColumn(r["field"], int(r["width"] or 0), r["format"], bool(r["hidden"]), bool(r["demote"]), bool(r["json"]))
        for r in rows
    ]


def layout_promotions(layout: list[LayoutColumn], existing: list[str]) -> list[str]:
    """Fields a layout promotes: not demoted, not timestamp or message, not already columns.

    A field that differs from a column (or an earlier field) only by case
    cannot become a column of its own; it is left unpromoted, and layouts
    still show it read from ``raw``.
    """
    out: list[str] = []
    taken = {c.lower() for c in existing}
    for c in layout:
        if c.demote or c.field in ("timestamp", "message") or c.field in existing or c.field in out:
            continue
        if c.field.lower() in taken:
            continue
        taken.add(c.field.lower())
        out.append(c.field)
    return out


def promote_layout(df: DataFrame, layout: list[LayoutColumn]) -> DataFrame:
    """Promote every field the layout names (hidden ones too), in one parse."""
    return promote_fields(df, layout_promotions(layout, df.columns))


def visible_columns(layout: list[LayoutColumn]) -> list[LayoutColumn]:
    return [c for c in layout if not c.hidden and not c.demote]


def _cells(df: DataFrame, layout: list[LayoutColumn]) -> tuple[DataFrame, dict[str, Column]]:
    cols = list(df.columns)
    visible = visible_columns(layout)
    keys = [c.field for c in visible if c.field not in cols]
    parsed, fields = with_json_fields(df, keys)
    values = {}
    for c in visible:
        values[c.field] = F.col(f"`{c.field}`") if c.field in cols else fields.text(c.field)
    return parsed, values


def layout_project(df: DataFrame, layout: list[LayoutColumn]) -> DataFrame:
    """``id`` then the layout's visible columns in order, unformatted."""
    parsed, values = _cells(df, layout)
    out = [F.col("id")]
    for c in visible_columns(layout):
        out.append(values[c.field].alias(c.field))
    return parsed.select(*out)


def render_layout_report(df: DataFrame, layout: list[LayoutColumn], keep=()) -> DataFrame:
    """The layout as report text: timestamps formatted, NULLs empty, cells fixed to width.

    Output: ``id``, the ``keep`` columns, then one STRING column per visible field.
    """
    parsed, values = _cells(df, layout)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = [F.col("id"), *[F.col(c) for c in keep]]
    for c in visible_columns(layout):
        v = values[c.field]
        is_time = isinstance(types.get(c.field), (T.TimestampNTZType, T.TimestampType))
        text = format_timestamp(v, c.format) if is_time and c.format else value_to_string(v)
        out.append(fixed_width(text, c.width).alias(c.field))
    return parsed.select(*out)


def get_record(logs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Full records of the requested ids, and the requested ids that are unknown.

    Both are semi/anti joins on ``id``; a repeated request gives one row.
    """
    wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias("id")).where(F.col("id").isNotNull()).distinct()
    found = logs.select("id", "raw").join(wanted, "id", "left_semi")
    missing = wanted.join(logs.select("id"), "id", "left_anti").withColumn(
        "error", F.lit("unknown id")
    )
    return found, missing


def backfill_join(core: DataFrame, raw_table: DataFrame, name: str) -> DataFrame:
    """Copy a field read from a separately stored raw table onto the core table by id.

    A left join: core rows without a raw row, or without the key, get NULL;
    ids are unique on both sides, so no core row is dropped or repeated.
    """
    extracted = extract_fields(raw_table, [name])
    return core.join(extracted, "id", "left")


def typed_values(df: DataFrame, name: str, kind: str = "int") -> DataFrame:
    """Strict typed reads of one JSON key, with a type error instead of a conversion.

    Rows are those that have the key. ``as_int`` holds numbers written
    without fraction or exponent that fit 64 bits; ``as_float`` any number;
    ``as_bool`` true/false. ``error`` is NULL when the value's kind fits the
    requested ``kind`` (int, float or bool), ``null value`` for JSON null, and
    ``type mismatch`` otherwise. The string "12" is not an int.
    """
    if kind not in ("int", "float", "bool"):
        raise ValueError("kind must be int, float or bool")
    token_schema = T.StructType([T.StructField(name, T.StringType())])
    parsed, fields = with_json_fields(df.select("id", "raw"), [name])
    token = F.from_json(F.col("raw"), token_schema).getField(name)
    v = fields.variant(name)
    k = fields.kind(name)
    staged = parsed.select("id", v.alias("__v"), k.alias("json_kind"), token.alias("__token")).where(
        F.col("__v").isNotNull()
    )
    plain_int = (F.col("json_kind") == "number") & F.col("__token").rlike(r"^-?[0-9]+$")
    as_int = F.when(plain_int, F.col("__token").try_cast("bigint"))
    as_float = F.when(F.col("json_kind") == "number", F.try_variant_get(F.col("__v"), "$", "double"))
    as_bool = F.when(F.col("json_kind") == "boolean", F.try_variant_get(F.col("__v"), "$", "boolean"))
    fits = {"int": F.col("as_int").isNotNull(), "float": F.col("json_kind") == "number", "bool": F.col("json_kind") == "boolean"}[kind]
    return staged.select("id", "json_kind", as_int.alias("as_int"), as_float.alias("as_float"), as_bool.alias("as_bool")).withColumn(
        "error",
        F.when(F.col("json_kind") == "null", F.lit("null value")).when(fits, F.lit(None).cast("string")).otherwise(F.lit("type mismatch")),
    )


def discover_fields(logs: DataFrame, promoted=None) -> DataFrame:
    """Every top-level key with its JSON kind, line count, and whether it is promoted.

    Each record becomes a map of key to VARIANT (last duplicate wins) and is
    exploded; the count per (key, kind) is partially aggregated in each task
    before the shuffle.
    """
    promoted_set = sorted(set(promoted if promoted is not None else CORE_FIELDS + ("app_id", "run_id")))
    as_map = F.try_parse_json("raw").cast("map<string,variant>")
    exploded = logs.select(F.explode(as_map).alias("field", "__v"))
    counts = exploded.groupBy("field", variant_kind(F.col("__v")).alias("json_type")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return counts.withColumn(
        "promoted", F.col("field").isin(promoted_set) if promoted_set else F.lit(False)
    )


def expand_json_fields(logs: DataFrame, json_fields: list[str]) -> DataFrame:
    """``id`` and the record with each named top-level JSON-string field replaced by its parsed value.

    A string is replaced only when it is, in full, one JSON value (the same
    strict two-way check as line validation); empty strings, text such as
    ``404 not found`` and non-string values stay as they are. One level only.
    """
    record = F.try_parse_json("raw").cast("map<string,variant>")

    def expand(key: Column, value: Column) -> Column:
        text = value.cast("string")
        wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
        keyed = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
        whole = wrapped.isNotNull() & keyed.isNotNull() & (F.trim(text) != "")
        parsed = F.variant_get(wrapped, "$[0]", "variant")
        eligible = key.isin(list(json_fields)) & (variant_kind(value) == "string") & whole
        return F.when(eligible, parsed).otherwise(value)

    expanded = F.transform_values(record, expand)
    return logs.select("id", F.to_json(F.to_variant_object(expanded)).alias("record"))
