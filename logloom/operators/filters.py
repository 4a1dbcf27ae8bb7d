"""Filter trees over the log table.

A filter is a tree of leaves ``(op, field, value)`` with ``op`` one of
``eq ne gt gte lt lte contains match``, and nodes ``and``, ``or`` and
``not``. It is stored as JSON (``{}`` means no filter) and compiled to one
boolean Column, so Spark evaluates it inside generated code and pushes
conditions on stored columns down to the Parquet scan.

Field lookup: a field that is a column of the table uses the column; any
other name is the top-level JSON key of ``raw`` (case-sensitive). The
literal's type decides the comparison:

* a string compares as text, by code point; on ``timestamp`` it is read as
  an RFC 3339 time;
* an integer compares as BIGINT where the field's text converts, else as DOUBLE;
* a float compares as DOUBLE;
* a boolean compares with a JSON true/false.

Values that do not convert, absent keys and NULL are unknown, and unknown
never matches (SQL three-valued logic): a row without the field matches
neither ``ne`` nor ``not eq``.
"""

from __future__ import annotations

import json
import math
import operator
from dataclasses import dataclass
from dataclasses import field as dc_field
from functools import reduce
from typing import Any

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import JsonFields, number_of, with_json_fields
from ..functions.time import rfc3339_literal

LEAF_OPS = ("eq", "ne", "gt", "gte", "lt", "lte", "contains", "match")
NODE_OPS = ("and", "or", "not")

_COMPARE = {
    "eq": operator.eq,
    "ne": operator.ne,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
}


class FilterError(ValueError):
    """A filter tree that cannot be read."""


@dataclass(frozen=True)
class Filter:
    """One node of a filter tree. ``Filter()`` is an empty ``and``: every row."""

    op: str = "and"
    field: str | None = None
    value: Any = None
    children: tuple["Filter", ...] = dc_field(default_factory=tuple)

    def fields(self) -> list[str]:
        """Field names the tree refers to, in first-use order."""
        out: list[str] = []
        if self.field is not None:
            out.append(self.field)
        for c in self.children:
            for f in c.fields():
                if f not in out:
                    out.append(f)
        return out

    def to_json(self) -> str:
        return json.dumps(_to_obj(self), ensure_ascii=False)


def _to_obj(f: Filter) -> dict:
    if f.op in LEAF_OPS:
        return {"op": f.op, "field": f.field, "value": f.value}
    return {"op": f.op, "children": [_to_obj(c) for c in f.children]}


def Eq(field: str, value) -> Filter:
    return Filter("eq", field, value)


def Ne(field: str, value) -> Filter:
    return Filter("ne", field, value)


def Gt(field: str, value) -> Filter:
    return Filter("gt", field, value)


def Gte(field: str, value) -> Filter:
    return Filter("gte", field, value)


def Lt(field: str, value) -> Filter:
    return Filter("lt", field, value)


def Lte(field: str, value) -> Filter:
    return Filter("lte", field, value)


def Contains(field: str, substring: str) -> Filter:
    return Filter("contains", field, substring)


def Match(field: str, pattern: str) -> Filter:
    return Filter("match", field, pattern)


def And(*children: Filter) -> Filter:
    return Filter("and", children=tuple(children))


def Or(*children: Filter) -> Filter:
    return Filter("or", children=tuple(children))


def Not(child: Filter) -> Filter:
    return Filter("not", children=(child,))


def check_pattern(pattern: str) -> None:
    """Raise FilterError for a regular expression that Spark cannot compile (checked where a session is active)."""
    spark = SparkSession.getActiveSession()
    if spark is not None:
        try:
            spark._jvm.java.util.regex.Pattern.compile(pattern)
        except IllegalArgumentException as e:
            raise FilterError(f"unreadable pattern {pattern!r}: {e}") from e


def parse_filter(spec: str | dict | None) -> Filter:
    """Read a filter tree from its JSON form; raises FilterError when it cannot."""
    if spec is None:
        return Filter()
    if isinstance(spec, str):
        try:
            spec = json.loads(spec)
        except json.JSONDecodeError as e:
            raise FilterError(f"filter is not valid JSON: {e}") from e
    return _from_obj(spec)


def _from_obj(obj) -> Filter:
    if not isinstance(obj, dict):
        raise FilterError(f"filter node must be an object, got {type(obj).__name__}")
    if not obj:
        return Filter()
    op = obj.get("op")
    if op in LEAF_OPS:
        name = obj.get("field")
        if not isinstance(name, str):
            raise FilterError(f"{op} needs a string field")
        if "value" not in obj:
            raise FilterError(f"{op} on {name!r} needs a value")
        value = obj["value"]
        if isinstance(value, (list, dict)):
            raise FilterError(f"{op} on {name!r}: value must be a string, number or boolean")
        if op in ("contains", "match") and not isinstance(value, str):
            raise FilterError(f"{op} on {name!r} needs a string value")
        if op == "match":
            check_pattern(value)
        return Filter(op, name, value)
    if op in NODE_OPS:
        children = obj.get("children", [])
        if not isinstance(children, list):
            raise FilterError(f"{op} children must be a list")
        parsed = tuple(_from_obj(c) for c in children)
        if op == "not" and len(parsed) != 1:
            raise FilterError(f"not takes exactly one child, got {len(parsed)}")
        return Filter(op, children=parsed)
    raise FilterError(f"unknown filter op {op!r}")


class FieldResolver:
    """Columns for field names: stored columns first, else JSON keys of ``raw``.

    ``texts`` maps JSON keys to columns already holding their text, so that
    many leaves on one field share one conversion.
    """

    def __init__(self, schema: T.StructType, fields: JsonFields, texts: dict[str, str] | None = None):
        self.types = {f.name: f.dataType for f in schema.fields}
        self.fields = fields
        self.texts = texts or {}

    def is_column(self, name: str) -> bool:
        return name in self.types

    def column(self, name: str) -> Column:
        return F.col(f"`{name}`")

    def dtype(self, name: str):
        return self.types.get(name)

    def text(self, name: str) -> Column:
        if self.is_column(name):
            c = self.column(name)
            return c if isinstance(self.types[name], T.StringType) else c.cast("string")
        if name in self.texts:
            return F.col(self.texts[name])
        return self.fields.text(name)

    def boolean(self, name: str) -> Column:
        if self.is_column(name):
            if isinstance(self.types[name], T.BooleanType):
                return self.column(name)
            t = self.text(name)
            return F.when(t.isin("true", "false"), t == "true")
        return F.when(self.fields.kind(name) == "boolean", self.fields.text(name) == "true")

    def number_column(self, name: str) -> Column | None:
        if self.is_column(name) and isinstance(self.types[name], T.NumericType):
            return self.column(name)
        return None


def json_keys_needed(schema: T.StructType, names) -> list[str]:
    cols = {f.name for f in schema.fields}
    return [n for n in names if n not in cols]


def _leaf(f: Filter, r: FieldResolver) -> Column:
    op, name, v = f.op, f.field, f.value
    if v is None:
        return F.lit(None).cast("boolean")
    if op == "contains":
        return r.text(name).contains(F.lit(v))
    if op == "match":
        return r.text(name).rlike(v)
    cmp = _COMPARE[op]
    if isinstance(v, int) and not -(1 << 63) <= v < 1 << 63:
        # Beyond 64 bits, values compare as floating-point numbers.
        v = float(v) if abs(v) < 1 << 1023 else math.inf if v > 0 else -math.inf
    if isinstance(v, bool):
        return cmp(r.boolean(name), F.lit(v))
    if isinstance(v, int):
        num = r.number_column(name)
        if num is not None:
            return cmp(num, F.lit(v))
        if isinstance(r.dtype(name), (T.TimestampNTZType, T.TimestampType)):
            return F.lit(None).cast("boolean")
        text = r.text(name)
        as_long = text.try_cast("bigint")
        return F.when(as_long.isNotNull(), cmp(as_long, F.lit(v).cast("bigint"))).otherwise(
            cmp(number_of(text), F.lit(float(v)))
        )
    if isinstance(v, float):
        num = r.number_column(name)
        if num is not None:
            return cmp(num.cast("double"), F.lit(v))
        if isinstance(r.dtype(name), (T.TimestampNTZType, T.TimestampType)):
            return F.lit(None).cast("boolean")
        return cmp(number_of(r.text(name)), F.lit(v))
    if isinstance(v, str):
        if isinstance(r.dtype(name), (T.TimestampNTZType, T.TimestampType)):
            ts = rfc3339_literal(v)
            if ts is None:
                return F.lit(None).cast("boolean")
            return cmp(r.column(name), F.lit(ts).cast("timestamp_ntz"))
        return cmp(r.text(name), F.lit(v))
    raise FilterError(f"unsupported literal {v!r}")


def compile_filter(f: Filter, r: FieldResolver) -> Column:
    """The filter as one boolean Column (NULL where unknown)."""
    if f.op in LEAF_OPS:
        return _leaf(f, r)
    kids = [compile_filter(c, r) for c in f.children]
    if f.op == "and":
        return reduce(operator.and_, kids, F.lit(True)) if kids else F.lit(True)
    if f.op == "or":
        return reduce(operator.or_, kids) if kids else F.lit(False)
    if f.op == "not":
        return ~kids[0]
    raise FilterError(f"unknown filter op {f.op!r}")


def prepare(df: DataFrame, names) -> tuple[DataFrame, FieldResolver]:
    """Attach the JSON fields among ``names`` (one parse) and return a resolver for all of them.

    Each field's text is added as its own column, computed once per row and
    shared by every leaf and sort key that uses it.
    """
    keys = json_keys_needed(df.schema, names)
    parsed, fields = with_json_fields(df, keys)
    texts = {k: f"__json_text{i}" for i, k in enumerate(fields.keys)}
    if texts:
        parsed = parsed.withColumns({c: fields.text(k) for k, c in texts.items()})
    return parsed, FieldResolver(df.schema, fields, texts)


def apply_filter(df: DataFrame, f: Filter | str | dict | None) -> DataFrame:
    """Rows of ``df`` that match ``f``; the columns of ``df`` are kept as they are."""
    flt = f if isinstance(f, Filter) else parse_filter(f)
    if flt.op == "and" and not flt.children:
        return df
    parsed, r = prepare(df, flt.fields())
    return parsed.where(compile_filter(flt, r)).select(*[F.col(f"`{c}`") for c in df.columns])
