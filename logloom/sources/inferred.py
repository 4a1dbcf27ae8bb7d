"""Schema inference over all records: one typed column per JSON key.

The keys of all lines, their types and how many lines have them are rows of a
distributed aggregation, so a log may have any number of keys. The most
frequent ones become columns; all others share one map column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import variant_kind, with_json_fields


def infer_key_types(logs: DataFrame) -> DataFrame:
    """(key, type, n): each top-level key, the SQL type that holds all its values, and its number of lines.

    Keys with nested values, with values of types that do not fit together, or
    with no value but null have type ``variant``.
    """
    record = F.try_parse_json("raw").cast("map<string,variant>")
    values = logs.select(F.explode(record).alias("key", "value"))
    # What is inside nested values does not matter, and would make the merged types grow with the data.
    nested = variant_kind(F.col("value")).isin("object", "array")
    flat = F.when(nested, F.parse_json(F.lit("{}"))).otherwise(F.col("value"))
    merged = values.groupBy("key").agg(F.schema_of_variant_agg(flat).alias("merged"), F.count(F.lit(1)).alias("n"))
    typed = ~F.col("merged").rlike("^(OBJECT|ARRAY|VARIANT|VOID)")
    return merged.select("key", F.when(typed, F.lower("merged")).otherwise("variant").alias("type"), "n")


def _column_names(keys: list[str]) -> list[str]:
    """A column name for each key; names taken already, in any case, get the suffix ``__2``, ``__3``, ..."""
    taken, names = {"id", *[k.lower() for k in keys]}, []
    used = {"id"}
    for key in keys:
        name, n = key, 1
        while name.lower() in used or (n > 1 and name.lower() in taken):
            n += 1
            name = f"{key}__{n}"
        used.add(name.lower())
        names.append(name)
    return names


def load_inferred(logs: DataFrame, max_columns: int = 1000) -> DataFrame:
    """``id`` plus one column per top-level key, typed by inference over all rows.

    The ``max_columns`` keys that most lines have become columns, in order of
    their names. If there are more, the map column ``other_keys`` holds the
    values of all others. Names that differ only by case are kept apart by a
    suffix (``__2``, ``__3``, ...); nested values stay VARIANT.
    """
    # At most max_columns + 1 rows; the last one only tells whether there are more keys.
    found = infer_key_types(logs).orderBy(F.desc("n"), "key").limit(max_columns + 1).collect()
    types = {r.key: r.type for r in sorted(found[:max_columns], key=lambda r: r.key)}
    names = _column_names([*types, "other_keys"])
    parsed, fields = with_json_fields(logs.select("id", "raw"), types)
    columns = [
        (fields.variant(key) if kind == "variant" else F.try_variant_get(fields.variant(key), "$", kind)).alias(name)
        for (key, kind), name in zip(types.items(), names, strict=False)
    ]
    if len(found) > max_columns:
        record = F.try_parse_json("raw").cast("map<string,variant>")
        columns.append(F.map_filter(record, lambda key, _: ~key.isin(list(types))).alias(names[-1]))
    return parsed.select("id", *columns)
