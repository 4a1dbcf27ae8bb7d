"""Files that each hold one JSON array of log records.

Every file is one row (path, content). A file whose content is not exactly
one JSON array is rejected whole; in an accepted file every object element
is a record, and other elements are quarantined. Elements are cut out of the
text, not rendered anew, so numbers and escapes stay as they were written.
Files are processed in parallel; the elements of one file stay together, as
they arrive together.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ids import assign_ids
from .ndjson import (
    LOG_COLUMNS,
    WHITESPACE,
    FieldMapping,
    service_of,
    with_core_columns,
)

# Files are cut into elements in Python workers, which need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENTS_SCHEMA = "path STRING, line_no BIGINT, reason STRING, element STRING"

_SPACE = re.compile(r"[ \t\r\n]*")
_STRING_OR_SPACE = re.compile(r'("(?:[^"\\]|\\.)*")|[ \t\r\n]+')


@dataclass
class ArrayLoad:
    logs: DataFrame
    quarantine: DataFrame


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def array_elements(text: str) -> list[str] | None:
    """Each element's text without white space outside strings; None if ``text`` is not exactly one JSON array."""
    decode = json.JSONDecoder(parse_constant=_refuse, parse_int=len, parse_float=len).raw_decode
    text = text.strip(WHITESPACE)
    found: list[str] = []
    if not text.startswith("["):
        return None
    at = _SPACE.match(text, 1).end()
    try:
        while text[at] != "]" or found:
            _, end = decode(text, at)
            found.append(_STRING_OR_SPACE.sub(r"\1", text[at:end]))
            at = _SPACE.match(text, end).end()
            if text[at] == "]":
                break
            if text[at] != ",":
                return None
            at = _SPACE.match(text, at + 1).end()
    except (ValueError, IndexError, RecursionError):
        return None
    return found if at == len(text) - 1 else None


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            elements = array_elements(content.as_py() or "")
            if elements is None:
                rows = [(path, None, "not_array", None)]
            else:
                rows = [(path, i, None if e[0] == "{" else "not_object", e) for i, e in enumerate(elements, 1)]
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.string(), pa.string()), strict=True)]
                yield pa.record_batch(columns, ["path", "line_no", "reason", "element"])


def array_file_elements(files: DataFrame) -> DataFrame:
    """(path, line_no, reason, element) for every element, and for every file that is not an array.

    ``reason`` is NULL for records.
    """
    return files.select("path", "content").mapInArrow(_split, ELEMENTS_SCHEMA)


def split_elements(elements: DataFrame, mappings: list[FieldMapping]) -> tuple[DataFrame, DataFrame]:
    """Records (without ids) and quarantine rows."""
    records = elements.where("reason is null").select(
        F.col("path").alias("source"), "line_no", F.col("element").alias("raw"),
        F.try_parse_json("element").alias("__v"), service_of(F.col("path")).alias("__service"),
    )
    core = with_core_columns(records, "__v", "__service", mappings)
    return core.select("source", "line_no", "timestamp", "level", "message", "raw"), elements.where("reason is not null")


def load_json_array(spark: SparkSession, files: DataFrame, mappings: list[FieldMapping], elements_path: str) -> ArrayLoad:
    """The canonical log table from array files, with ids by (path, element position).

    The elements are written to ``elements_path`` once; both results read them from there.
    """
    array_file_elements(files).write.parquet(elements_path)
    records, quarantine = split_elements(spark.read.schema(ELEMENTS_SCHEMA).parquet(elements_path), mappings)
    return ArrayLoad(assign_ids(records).select(*LOG_COLUMNS), quarantine)


def read_array_files(spark: SparkSession, paths) -> DataFrame:
    """Read JSON-array files whole as (path, content)."""
    return spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
    )
