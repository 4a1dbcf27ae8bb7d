"""Continuous ingest of JSON-array export files.

Each arriving file (path, content) is checked and exploded exactly as the
batch array load does; records and rejected files or elements are committed
per micro-batch. Ids are ranks of (source, element position) over all stored
records, as in the batch load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.ids import assign_ids
from ..session import configure
from ..sinks.tables import BatchTable
from ..sources.json_array import array_file_elements, split_elements
from ..sources.ndjson import LOG_COLUMNS, FieldMapping

ARRAY_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("written_at", T.TimestampNTZType()),
        T.StructField("content", T.StringType()),
    ]
)

RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("level", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("raw", T.StringType()),
    ]
)

REJECTS_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("element", T.StringType()),
    ]
)


def read_array_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ARRAY_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(landing)


def follow_arrays(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str,
    mappings: list[FieldMapping], trigger: dict | None = None,
) -> StreamingQuery:
    configure(spark)
    records = BatchTable(spark, f"{root}/rows", RECORDS_SCHEMA)
    rejects = BatchTable(spark, f"{root}/quarantine", REJECTS_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        elements = array_file_elements(batch).persist()
        try:
            rows, bad = split_elements(elements, mappings)
            rejects.write(bad, f"{batch_id:012d}")
            records.write(rows, f"{batch_id:012d}")
        finally:
            elements.unpersist()

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def array_table(spark: SparkSession, root: str) -> DataFrame:
    stored = BatchTable(spark, f"{root}/rows", RECORDS_SCHEMA).read()
    return assign_ids(stored).select(*LOG_COLUMNS)


def array_rejects(spark: SparkSession, root: str) -> DataFrame:
    return BatchTable(spark, f"{root}/quarantine", REJECTS_SCHEMA).read()
