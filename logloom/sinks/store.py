"""A log store built in one run from log files and JSON-array exports.

A run writes a version of its own: the records of both kinds of file in one
table by UTC day, with a layout's fields as columns, and everything rejected in
a quarantine table. Only then one small file makes the version current. A run
that stops half-way therefore changes nothing and the next one does the whole
job; running again over the same input gives the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json import with_json_fields
from ..operators.fields import LayoutColumn, layout_promotions
from ..operators.ids import assign_ids
from ..session import configure
from ..sources.json_array import array_file_elements
from ..sources.ndjson import LOG_COLUMNS, LOG_SCHEMA, QUARANTINE_SCHEMA, FieldMapping, classify_lines, store_classified, write_by_day
from .tables import list_names, read_small_text, touch

_DATED = [*LOG_COLUMNS, "log_date"]


class LogStore:
    """The versions of a log store under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[str]:
        return list_names(self.spark, f"{self.root}/versions")

    def _current(self) -> tuple[str, list[str]]:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.root} holds no finished log store")
        folder, *promoted = read_small_text(self.spark, f"{self.root}/versions/{versions[-1]}").split("\n")
        return folder, promoted

    def build(self, lines: DataFrame, files: DataFrame, mappings: list[FieldMapping], layout: list[LayoutColumn]) -> None:
        """Load log lines (path, line_no, line) and array files (path, content) into a new version.

        Ids are dense ranks by source and position; at equal positions log
        lines come before array elements. Both kinds are parsed in the same
        pass, and written once before rows are numbered, so that no lost
        executor makes Spark parse them again.
        """
        configure(self.spark)
        folder = f"{self.root}/data/{uuid.uuid4().hex}"
        promoted = layout_promotions(layout, _DATED)
        elements = array_file_elements(files)
        elements.write.parquet(f"{folder}/elements")
        elements = self.spark.read.schema(elements.schema).parquet(f"{folder}/elements")

        records = lines.select("path", "line_no", "line", F.lit(0).alias("kind")).unionByName(
            elements.where("reason is null").select("path", "line_no", F.col("element").alias("line"), F.lit(1).alias("kind"))
        )
        parsed = store_classified(classify_lines(records, mappings, keep=("kind",)), f"{folder}/parsed")

        bad = parsed.where("reason is not null").select(F.col("source").alias("path"), "line_no", "reason", "line").unionByName(
            elements.where("reason is not null").withColumnRenamed("element", "line")
        )
        bad.write.parquet(f"{folder}/quarantine")
        placed = parsed.where("reason is null").withColumn("__place", F.col("line_no") * 2 + F.col("kind"))
        numbered = assign_ids(placed, line_no="__place")
        found, fields = with_json_fields(numbered, promoted)
        write_by_day(found.select(*LOG_COLUMNS, *[fields.text(p).alias(p) for p in promoted]), f"{folder}/logs")
        touch(self.spark, f"{self.root}/versions/{len(self.versions()):08d}", "\n".join([folder, *promoted]))

    def table(self) -> DataFrame:
        """The current version's records, with ``log_date`` and the layout's columns."""
        folder, promoted = self._current()
        day = T.StructField("log_date", T.DateType())
        schema = T.StructType([*LOG_SCHEMA.fields, *[T.StructField(p, T.StringType()) for p in promoted], day])
        return self.spark.read.schema(schema).parquet(f"{folder}/logs").select(*_DATED, *[F.col(f"`{p}`") for p in promoted])

    def quarantine(self) -> DataFrame:
        """Rejected lines, array files and array elements of the current version, with reasons."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{self._current()[0]}/quarantine")
