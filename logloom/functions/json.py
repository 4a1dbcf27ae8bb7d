"""JSON field access on raw log records.

A record stays as its JSON text in the ``raw`` column. Fields are read from
it with one ``from_json`` per query: every key the query needs becomes a
VARIANT field of a single struct, so each record is parsed once no matter how
many fields are used. Keys are matched exactly (case-sensitive) and the last
of duplicate keys wins.

The text of a value follows the usual JSON rendering: strings unquoted,
numbers as their shortest decimal form, booleans as ``true``/``false``,
objects and arrays as compact JSON, and JSON null as SQL NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON kinds a value can have.
KINDS = ("string", "number", "boolean", "object", "array", "null")

_STRUCT_COL = "__json_fields"

# Decimal number text. Casts to DOUBLE also take suffixes such as 12d, and names such as NaN.
_NUMBER = r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def number_of(text: Column) -> Column:
    """The DOUBLE that a text spells out in decimal digits; NULL for any other text."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def variant_kind(v: Column) -> Column:
    """JSON kind of a VARIANT value; NULL when the value itself is absent."""
    schema = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def variant_text(v: Column) -> Column:
    """Text of a VARIANT value: strings unquoted, others as compact JSON; NULL for null."""
    return v.cast("string")


def fields_struct(raw: Column, keys: list[str]) -> Column:
    """One parse of ``raw`` into a struct of VARIANT values, one field per key.

    The struct's fields are named ``c0, c1, ...`` by position so that keys
    differing only by case (``trace_id`` and ``Trace_ID``) stay apart.
    """
    schema = T.StructType([T.StructField(k, T.VariantType(), True) for k in keys])
    positional = T.StructType(
        [T.StructField(f"c{i}", T.VariantType(), True) for i in range(len(keys))]
    )
    return F.from_json(raw, schema).cast(positional)


class JsonFields:
    """Handles to the values of several top-level keys of ``raw``.

    Build it with :func:`with_json_fields`; then ``variant(k)``, ``text(k)``
    and ``kind(k)`` give Columns over the already-parsed struct.
    """

    def __init__(self, keys: list[str], struct_col: str):
        self.keys = keys
        self.struct_col = struct_col
        self._index = {k: i for i, k in enumerate(keys)}

    def variant(self, key: str) -> Column:
        return F.col(self.struct_col).getField(f"c{self._index[key]}")

    def text(self, key: str) -> Column:
        return variant_text(self.variant(key))

    def kind(self, key: str) -> Column:
        return variant_kind(self.variant(key))


def with_json_fields(
    df: DataFrame,
    keys: Iterable[str],
    raw: str = "raw",
    struct_col: str = _STRUCT_COL,
) -> tuple[DataFrame, JsonFields]:
    """Add one struct column holding the VARIANT values of ``keys`` read from ``raw``."""
    unique: list[str] = []
    for k in keys:
        if k not in unique:
            unique.append(k)
    if not unique:
        return df, JsonFields([], struct_col)
    return (
        df.withColumn(struct_col, fields_struct(F.col(raw), unique)),
        JsonFields(unique, struct_col),
    )


def json_text(raw: Column, key: str) -> Column:
    """Text of one top-level key of a JSON record (its own parse)."""
    return variant_text(fields_struct(raw, [key]).getField("c0"))


def extract_json_fields(df: DataFrame, keys: list[str], raw: str = "raw") -> DataFrame:
    """Project ``keys`` as text columns beside the existing ones, parsing each record once."""
    parsed, fields = with_json_fields(df, keys, raw)
    return parsed.select(
        *[F.col(c) for c in df.columns],
        *[fields.text(k).alias(k) for k in fields.keys],
    )


def record_kind_checks(text: Column) -> tuple[Column, Column]:
    """Strict checks that ``text`` is exactly one JSON value.

    Spark's JSON-to-variant parser is strict about syntax but stops after the
    first value, ignoring anything behind it. Wrapping the text as ``[s]``
    gives the strict parse; the object form ``{"v":s}`` then fails whenever
    the text holds a second value or closes a bracket early, whichever way
    the array form let it through. That second form only guards structure,
    so it uses the cheaper streaming parser behind ``json_object_keys``.
    Where the text starts with an object, the array form lets something
    through only if a ``]`` or ``,`` follows a ``}``, so most records are
    parsed once. Returns (array-wrapped variant, object-form ok).
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    keyed = F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))
    plain_object = text.startswith("{") & ~text.rlike(r"\}[ \t\r\n]*[\],]")
    return wrapped, F.when(plain_object, F.lit(True)).otherwise(keyed.isNotNull())
