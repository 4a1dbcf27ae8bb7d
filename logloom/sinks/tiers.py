"""A log table kept in two tiers, live and archive, and incremental file loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import as_timestamp_literal
from ..session import new_work_dir
from ..sources.ndjson import LOG_SCHEMA, classify_lines, number_valid, read_field_mappings, store_classified
from .tables import BatchTable, list_names, read_small_text, touch


class TieredLogTable:
    """A live table that is rewritten as versions, and an append-only archive.

    ``archive_and_trim`` moves rows older than a cutoff: it appends them to
    the archive (skipping ids the archive already holds) and then commits a
    new live version without them. Re-running with the same cutoff moves
    nothing, and a run that stopped half-way is completed by the next one.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = LOG_SCHEMA):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.archive_table = BatchTable(spark, f"{self.root}/archive", schema)

    def _versions(self) -> list[int]:
        return sorted(int(n[1:]) for n in list_names(self.spark, f"{self.root}/live/_commits") if n.startswith("v"))

    def live(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        target = read_small_text(self.spark, f"{self.root}/live/_commits/v{versions[-1]}")
        return self.spark.read.schema(self.schema).parquet(target)

    def archive(self) -> DataFrame:
        return self.archive_table.read()

    def _commit_live(self, df: DataFrame) -> None:
        versions = self._versions()
        n = (versions[-1] + 1) if versions else 1
        target = f"{self.root}/live/data/v{n}-{uuid.uuid4().hex[:8]}"
        df.select(*[f.name for f in self.schema.fields]).write.parquet(target)
        touch(self.spark, f"{self.root}/live/_commits/v{n}", target)

    def create(self, logs: DataFrame) -> None:
        if self._versions():
            raise FileExistsError(f"{self.root} already holds a live table")
        self._commit_live(logs)

    def archive_and_trim(self, before) -> None:
        cutoff = F.lit(as_timestamp_literal(before)).cast("timestamp_ntz")
        live = self.live()
        old = F.col("timestamp") < cutoff
        moving = live.where(old)
        if moving.limit(1).count() == 0:
            return
        archived = self.archive()
        fresh = moving.join(archived.select("id"), "id", "left_anti")
        self.archive_table.write(fresh, uuid.uuid4().hex[:12])
        self._commit_live(live.where(~old | F.col("timestamp").isNull()))

    def tiers(self) -> DataFrame:
        """Both tiers with a ``tier`` column."""
        return self.archive().withColumn("tier", F.lit("archive")).unionByName(
            self.live().withColumn("tier", F.lit("live"))
        )


FILES_SCHEMA = T.StructType([T.StructField("path", T.StringType())])


class IncrementalLogTable:
    """A log table that grows by whole files; a file already loaded is skipped by path.

    Each run loads the offered files that are new, numbers their valid lines
    after the highest id so far in (source, line_no) order, and commits the
    rows together with the list of files as one batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.rows = BatchTable(spark, f"{self.root}/rows", LOG_SCHEMA)
        self.files = BatchTable(spark, f"{self.root}/files", FILES_SCHEMA)

    def table(self) -> DataFrame:
        return self.rows.read(set(self.files.committed()))

    def loaded_files(self) -> DataFrame:
        return self.files.read()

    def load(self, lines: DataFrame, field_mappings: DataFrame | None = None) -> int:
        """Load the new files among ``lines`` (path, line_no, line); returns the number of new files."""
        offered = lines.select("path").distinct()
        new_files = offered.join(self.loaded_files(), "path", "left_anti")
        new_paths = new_files.count()
        if new_paths == 0:
            return 0
        current = self.table()
        top = current.agg(F.max("id")).collect()[0][0] or 0
        mappings = read_field_mappings(field_mappings)
        fresh = lines.join(new_files, "path", "left_semi")
        classified = store_classified(classify_lines(fresh, mappings), new_work_dir(self.spark, "parsed"))
        numbered = number_valid(classified, start=int(top))
        batch = uuid.uuid4().hex[:12]
        # Rows first, then the file list; a batch counts only when both are committed.
        self.rows.write(numbered, batch)
        self.files.write(new_files, batch)
        return new_paths
