"""Prepare a training corpus from the ``documents`` table, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of tables. All but the last return the columns of ``documents``;
the last writes token files and returns a checksum of each document in them.
Documents are rows with doc_id, text, lang and source; other columns, whatever
their names, pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.contamination import find_contamination
from logloom.llm.language import fit_language_model, identify_languages
from logloom.llm.mixture import mix_sources
from logloom.llm.queries import MIXTURE_WEIGHTS, mixture_levels, tokenizer_file
from logloom.llm.similar import similar_documents
from logloom.llm.tokens import read_token_files, token_checksums, write_token_files
from logloom.session import checkpoint_dir, new_work_dir


USED = ("doc_id", "text", "lang", "source")


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns that no stage uses in one, out of the way of the columns that operators add."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in USED]
    return docs.select(*USED, *([F.struct(*others).alias("__others")] if others else []))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col(c) if c in USED else F.col("__others")[c].alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or without a language more likely than all others together.

    A document without a language label gets the one found.
    """
    found = identify_languages(_set_aside(docs), fit_language_model(docs)).where("lang_pred != 'und' and score > 0.5")
    return _restored(found.withColumn("lang", F.coalesce("lang", "lang_pred")), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones, and one of equal rows."""
    others = similar_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    left = docs.join(others, "doc_id", "left_anti").withColumn("__text", F.xxhash64("text"))
    return left.dropDuplicates(["doc_id", "__text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _restored(find_contamination(_set_aside(docs), benchmark).where(F.size("item_ids") == 0), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by domain, language and source, some of them several times."""
    return _restored(mix_sources(_set_aside(docs), mixture_levels(), MIXTURE_WEIGHTS), docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return what they hold: doc_id, start, n_tokens and a checksum."""
    checkpoint_dir(spark)
    path = new_work_dir(spark, "corpus")
    write_token_files(docs, path, tokenizer_file("byte_bpe_50k.json"))
    return token_checksums(read_token_files(spark, path))


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
    ("token-ID output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written as Parquet and read again."""
    checkpoint_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = new_work_dir(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
