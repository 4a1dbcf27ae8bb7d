"""A stored word index of log messages, for searches that read only their own words.

The index has one row for each word of each message. It is stored in buckets by
word and sorted within them, so a search opens the buckets of its terms, and
Parquet statistics skip what lies between the terms. Rows are dealt by word and
line id, so a word that stands in a third of all messages is spread over many
files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.analytics import TOKEN_PATTERN, fold_terms, ranked_hits
from ..operators.ids import partition_count

SCHEMA = "token STRING, id BIGINT, n BIGINT, bucket INT"


def message_tokens(logs: DataFrame) -> DataFrame:
    """(token, id, n): how often each lower-cased run of letters and digits occurs in each message."""
    words = logs.select("id", F.explode(F.split("message", TOKEN_PATTERN)).alias("word")).where("word != ''")
    return words.groupBy("id", F.lower("word").alias("token")).agg(F.count("*").alias("n")).select("token", "id", "n")


class SearchIndex:
    """The word index stored at ``path``; ``buckets`` has to stay the same for a stored index."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = 256):
        self.spark, self.path, self.buckets = spark, path, buckets

    def _bucket(self, token: Column) -> Column:
        return F.pmod(F.xxhash64(token), F.lit(self.buckets)).cast("int")

    def write(self, logs: DataFrame, mode: str = "errorifexists") -> None:
        """Index the messages of ``logs`` (id, message)."""
        order = ["bucket", "token", "id"]
        entries = message_tokens(logs).withColumn("bucket", self._bucket(F.col("token")))
        dealt = entries.repartitionByRange(partition_count(logs), *order).sortWithinPartitions(*order)
        dealt.write.mode(mode).partitionBy("bucket").parquet(self.path)

    def entries(self) -> DataFrame:
        """All entries: token, id, n."""
        return self.spark.read.schema(SCHEMA).parquet(self.path).drop("bucket")

    def entries_of(self, terms: list[str]) -> DataFrame:
        """The entries of some folded terms; only their buckets are read."""
        if not terms:
            return self.entries().limit(0)
        buckets = self.spark.range(1).select(*[self._bucket(F.lit(t)) for t in terms]).first()
        stored = self.spark.read.schema(SCHEMA).parquet(self.path)
        return stored.where(F.col("bucket").isin(sorted(set(buckets))) & F.col("token").isin(terms)).drop("bucket")

    def search(self, terms, mode: str = "any") -> DataFrame:
        """(id, hits, rank) of the messages with any or all of the terms, without reading the messages."""
        folded = fold_terms(terms)
        hits = self.entries_of(folded).groupBy("id").agg(F.count("*").cast("int").alias("hits"))
        return ranked_hits(hits, len(folded), mode)
