"""The operators of this package, applied to whole tables with production settings.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``. The folder of tokenizer files is named by the environment
variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm.contamination import find_contamination
from logloom.llm.credentials import find_credentials
from logloom.llm.katz import score_texts
from logloom.llm.language import fit_language_model, identify_languages
from logloom.llm.lines import delete_repeated_lines
from logloom.llm.mixture import mix_sources
from logloom.llm.passages import delete_repeated_passages
from logloom.llm.similar import similar_documents
from logloom.llm.tokens import read_token_files, token_checksums, write_token_files
from logloom.llm.vectors import near_duplicate_vectors
from logloom.llm.whitening import whiten_vectors
from logloom.session import checkpoint_dir, new_work_dir

#: Prose gets four times the tokens of tables; English three times those of another language.
MIXTURE_WEIGHTS = {("prose",): 4, ("prose", "en"): 3, ("tables", "en"): 3}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A fixed fold of each document, from the digits of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def mixture_levels() -> dict[str, Column]:
    """Domain, language and source; text in cells divided by bars is a table."""
    domain = F.when(F.contains(F.col("text"), F.lit(" | ")), "tables").otherwise("prose")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of documents with at least 80 % of word 5-grams in common."""
    return similar_documents(_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 20 or more words that appear earlier."""
    return delete_repeated_passages(_table(spark, tables_dir, "documents")).select("doc_id", "n_words", "n_removed", "kept_sha256")


def repeated_line_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without runs of lines that appear earlier."""
    return delete_repeated_lines(_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents and epochs of a mixture as large as the input, by domain, language and source."""
    mixed = mix_sources(_table(spark, tables_dir, "documents"), mixture_levels(), MIXTURE_WEIGHTS)
    return mixed.select("doc_id", "lang", "source", "epoch", "n_tokens")


def token_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back and return a checksum of each document."""
    checkpoint_dir(spark)
    path = new_work_dir(spark, "tokens")
    write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_checksums(read_token_files(spark, path))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, by a model fitted on two thirds of the ids."""
    docs, held_out = _table(spark, tables_dir, "documents"), _fold(3) == 1
    model = fit_language_model(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return find_contamination(docs, _table(spark, tables_dir, "benchmark")).select("doc_id", "item_ids", "containment")


def document_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How probable each document is to a language model of six sevenths of the ids."""
    scored = score_texts(_table(spark, tables_dir, "documents"), _fold(7) != 2)
    return scored.select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document."""
    return find_credentials(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links to embeddings of the same label with cosine 0.93 or more."""
    return near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of each embedding."""
    return whiten_vectors(_table(spark, tables_dir, "embeddings"))
