"""Which settings changed from one start of a service to the next.

Services log their configuration when they start, under the key ``config``: as
an object, or as a string that holds one. The configurations of all files are
numbered through, each meets the one before it in its file by number, and both
are compared setting by setting. So a file with very many starts is spread over
many tasks.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json import with_json_fields
from .ids import DEFAULT_BLOCK_SIZE, assign_ids

# The settings are read in Python workers; shipping this module by value
# means executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Number(str):
    """A JSON number as written."""

    def value(self) -> str:
        """The same text for every spelling of a number, such as 1.50 and 15e-1."""
        mantissa, _, exponent = self.lower().lstrip("-").partition("e")
        whole, _, part = mantissa.partition(".")
        digits = (whole + part).lstrip("0")
        zeros = len(digits) - len(digits.rstrip("0"))
        if not digits:
            return "0"
        return f"{'-' if self.startswith('-') else ''}{digits.rstrip('0')}e{int(exponent or 0) - len(part) + zeros}"


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _read(text: str) -> object:
    return json.loads(text, parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)


def _text(value: object, plain: bool = False) -> str:
    """Compact JSON; ``plain`` gives equal values equal texts, whatever their key order and number spelling."""
    if isinstance(value, _Number):
        return value.value() if plain else str(value)
    if isinstance(value, list):
        return f"[{','.join([_text(v, plain) for v in value])}]"
    if isinstance(value, dict):
        items = sorted(value.items()) if plain else value.items()
        return f"{{{','.join([f'{_text(k)}:{_text(v, plain)}' for k, v in items])}}}"
    return json.dumps(value, ensure_ascii=False)


def _storable(text: str) -> str:
    """Half of a surrogate pair cannot be stored and becomes a question mark."""
    return text.encode("utf-8", "replace").decode("utf-8")


def settings_of(record: str, key: str = "config") -> list[dict] | None:
    """The settings of a record's configuration as path, value and comparable value; None if it has none."""
    try:
        config = _read(record).get(key)
        config = _read(config) if isinstance(config, str) and not isinstance(config, _Number) else config
        if not isinstance(config, dict):
            return None
        found, left = [], [((), config)]
        while left:
            path, value = left.pop()
            if isinstance(value, dict) and (value or not path):
                left.extend(((*path, name), inner) for name, inner in value.items())
            else:
                found.append({"path": [_storable(p) for p in path], "value": _storable(_text(value)), "plain": _storable(_text(value, plain=True))})
        return found
    except (ValueError, RecursionError):
        return None


def config_changes(logs: DataFrame, key: str = "config", block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(id, source, timestamp, path, old_value, new_value): one row for each setting added, removed or changed.

    A setting is a path of keys to anything but an object with keys of its own;
    an array is one value. Values are compact JSON text, NULL where the setting
    is absent. They compare as JSON, so white space, key order and the spelling
    of numbers and strings make no difference. The first configuration of a file
    gives no rows. Texts that are not an object in full are skipped, as are
    those nested some hundred levels deep.
    """

    @F.pandas_udf("array<struct<path: array<string>, value: string, plain: string>>")
    def settings(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for records in batches:
            yield records.map(lambda record: settings_of(record, key))

    parsed, fields = with_json_fields(logs.select("id", "source", "line_no", "timestamp", "raw"), [key])
    # Only records that may hold a configuration go to Python.
    likely = parsed.where(fields.kind(key).isin("object", "string") & fields.text(key).rlike(r"\A\s*\{"))
    configs = likely.select("id", "source", "line_no", "timestamp", settings("raw").alias("settings")).where("settings IS NOT NULL")
    numbered = assign_ids(configs, id_col="number", block_size=block_size)

    by_path = F.map_from_entries(F.transform("settings", lambda s: F.struct(F.to_json(s["path"]), s)))
    later = numbered.select("id", "source", "timestamp", "number", by_path.alias("new"))
    earlier = numbered.select("source", (F.col("number") + 1).alias("number"), by_path.alias("old"))
    pairs = later.join(earlier, ["source", "number"])
    both = F.map_values(F.map_zip_with("old", "new", lambda _, old, new: F.struct(old.alias("old"), new.alias("new"))))
    changed = F.filter(both, lambda s: ~s["old"]["plain"].eqNullSafe(s["new"]["plain"]))
    return pairs.select("id", "source", "timestamp", F.explode(changed).alias("setting")).select(
        "id", "source", "timestamp", F.coalesce("setting.new.path", "setting.old.path").alias("path"),
        F.col("setting.old.value").alias("old_value"), F.col("setting.new.value").alias("new_value"),
    )
