"""Delete runs of lines that repeat an earlier text.

A run of consecutive lines is a later copy when the same lines also start
earlier: in a document with a smaller id, or earlier in the same document. A
later copy is maximal when no longer one contains it. It is deleted if it has
at least ``min_words`` words, however many lines they stand on, so one short
sentence is enough. Blank lines count for nothing: runs are compared without
them, and those inside a deleted run go with it. What stays of the copies are
blank lines and runs of fewer words.

A word is at most 20 characters long, or two characters in scripts written
without spaces, so long strings and such scripts are judged by their length.

The lines of all documents form one sequence of line ids, and a suffix array
over it finds the copies:

1. Prefix doubling ranks every suffix by its first line, then by its first 2,
   4, 8 ... lines, each time from the ranks of the two halves. Suffixes that
   are alone with their rank drop out, as do those that end, so only the
   repeated part of the corpus is sorted, until nothing is repeated.
2. Suffixes with the same first n lines are an interval of the array whose
   longest common prefix is n or more. A suffix that is not the earliest of its
   interval starts a later copy. The longest n for which that holds is found
   from the ranks, one binary digit at a time.
3. Copies that end at the same line are parts of the longest one of them, which
   is maximal.

Texts that repeat an earlier one as a whole are one maximal copy each and are
not sorted. All steps are DataFrame operations. A line that very many documents
share is one row of the rank table, and joins to it are split by adaptive
execution.

Odd input: a NULL text has no lines and stays NULL; an empty text has one
empty line; rows that repeat an id and its text are one document and get the
same result; a repeated id with another text is a document of its own. A NULL
id sorts first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import stored

#: A document is an id and a text; ``at`` counts its lines that are not blank.
_DOCUMENT = ["doc_id", "version"]
_PLACE = [*_DOCUMENT, "at"]
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF"
WORD = rf"[^\s{_UNSPACED}]{{1,20}}|[{_UNSPACED}]{{1,2}}"


def _solid_lines(docs: DataFrame) -> DataFrame:
    """The lines that are not blank: place, line number, words, and hashes of the line and of its whole text."""
    numbered = F.transform(F.split("text", "\n"), lambda text, i: F.struct(i.alias("line"), text.alias("text")))
    solid = F.filter(numbered, lambda x: x["text"].rlike(r"\S"))
    lines = docs.select(*_DOCUMENT, F.hash("text").alias("twin"), F.posexplode(solid).alias("at", "own")).select(*_PLACE, "twin", "own.*")
    return lines.select(
        *_PLACE, "twin", "line", F.regexp_count("text", F.lit(WORD)).alias("words"), F.xxhash64("text").alias("id"), F.hash("text").alias("check")
    )


def _later_twins(lines: DataFrame) -> DataFrame:
    """The documents whose whole text also stands under a smaller id."""
    texts = lines.where("at = 0").select(*_DOCUMENT, "twin")
    originals = texts.groupBy("version", "twin").agg(F.min("doc_id").alias("original"), F.max("doc_id").alias("last")).where("last > original")
    return texts.join(originals, ["version", "twin"]).where("doc_id > original").select(*_DOCUMENT).distinct()


def _ranked(suffixes: DataFrame, by: list[str]) -> DataFrame:
    """Suffixes that agree on ``by`` with another one, ranked in its order, with each rank's earliest place."""
    groups = suffixes.groupBy(*by).agg(F.count("*").alias("n"), F.min(F.struct(*_PLACE)).alias("first")).where("n > 1").drop("n")
    # After a sort the generated ids rise with the sort order; storing them fixes the ranks.
    ranks = stored(groups.orderBy(*by).withColumn("rank", F.monotonically_increasing_id()), "ranks")
    return stored(suffixes.join(ranks, by).select(*_PLACE, "line", "end", "words", "rank", "first"), "suffixes")


def _suffix_ranks(lines: DataFrame) -> list[DataFrame]:
    """The repeated suffixes ranked by their first 1, 2, 4, 8 ... lines."""
    levels = [_ranked(lines.withColumn("end", F.col("line")), ["id", "check"])]
    while not levels[-1].isEmpty():
        half = 1 << (len(levels) - 1)
        second = levels[-1].select(
            *_DOCUMENT, (F.col("at") - half).alias("at"), "end", F.col("words").alias("more"), F.col("rank").alias("next")
        )
        both = levels[-1].select(*_PLACE, "line", "words", F.col("rank").alias("own")).join(second, _PLACE)
        levels.append(_ranked(both.withColumn("words", F.col("words") + F.col("more")), ["own", "next"]))
    return levels[:-1] or levels


def _lengthened(copies: DataFrame, level: DataFrame, more: int) -> DataFrame:
    """``copies`` with ``more`` lines added to those that still start earlier with them; ``level`` ranks runs of ``more`` lines.

    An interval is named by its length and its earliest place. That place may
    be no copy itself, so it joins in as a witness without a line number.
    """
    growing = copies.where(F.col("length") > more)
    witnesses = growing.select("first", "length").distinct().select("first.*", "length", "first")
    following = level.select(
        *_DOCUMENT, F.col("at").alias("next_at"), "rank", F.col("end").alias("next_end"), F.col("words").alias("next_words")
    )
    tried = growing.unionByName(witnesses, allowMissingColumns=True).withColumn("next_at", F.col("at") + F.col("length"))
    tried = tried.join(following, [*_DOCUMENT, "next_at"], "left")
    interval = ["length", "first", "rank"]
    earliest = tried.where("rank IS NOT NULL").groupBy(*interval).agg(F.min(F.struct(*_PLACE)).alias("earliest"))
    judged = tried.where("line IS NOT NULL").join(earliest, interval, "left")
    longer = F.coalesce(F.struct(*_PLACE) > F.col("earliest"), F.lit(False))
    grown = judged.select(
        *_PLACE, "line", F.when(longer, F.col("next_end")).otherwise(F.col("end")).alias("end"),
        (F.col("words") + F.when(longer, F.col("next_words")).otherwise(0)).alias("words"),
        F.when(longer, F.col("earliest")).otherwise(F.col("first")).alias("first"),
        (F.col("length") + F.when(longer, more).otherwise(0)).alias("length"),
    )
    return stored(copies.where(F.col("length") <= more).unionByName(grown), "copies")


def repeated_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, version, line, end, words): the maximal later copies, from ``line`` to ``end``.

    ``docs`` has doc_id, version and text; neither of the first two is NULL,
    and version tells texts under one id apart.
    """
    # The texts are split only once.
    lines = stored(_solid_lines(docs), "lines")
    twins = stored(_later_twins(lines), "twins")
    whole = lines.join(twins, _DOCUMENT).drop("twin").distinct().groupBy(*_DOCUMENT).agg(
        F.min("line").alias("line"), F.max("line").alias("end"), F.sum("words").alias("words")
    )
    often = lines.groupBy("id", "check").count().where("count > 1").drop("count")
    repeated = lines.drop("twin").join(often, ["id", "check"]).join(twins, _DOCUMENT, "left_anti").distinct()
    levels = _suffix_ranks(stored(repeated, "repeated"))

    later = [
        level.where(F.struct(*_PLACE) > F.col("first")).select(*_PLACE, F.struct(F.lit(1 << k).alias("length"), "line", "end", "words", "first").alias("run"))
        for k, level in enumerate(levels)
    ]
    longest = reduce(DataFrame.unionByName, later).groupBy(*_PLACE).agg(F.max("run").alias("run"))
    copies = stored(longest.select(*_PLACE, "run.line", "run.end", "run.words", "run.first", "run.length"), "copies")
    for k in reversed(range(len(levels) - 1)):
        copies = _lengthened(copies, levels[k], 1 << k)
    maximal = copies.groupBy(*_DOCUMENT, "end").agg(F.min("line").alias("line"), F.max("words").alias("words"))
    return maximal.select(*_DOCUMENT, "line", "end", "words").unionByName(whole)


def delete_repeated_lines(docs: DataFrame, key: str = "doc_id", column: str = "text", min_words: int = 3) -> DataFrame:
    """(key, n_lines, n_removed, n_runs, kept_text) for every row; ``n_runs`` counts the maximal later copies deleted."""
    least = F.lit(-(1 << 63))
    rows = docs.select(
        F.coalesce(F.col(key).cast("bigint"), least).alias("doc_id"), F.xxhash64(column).alias("version"),
        F.col(key).alias("key"), F.col(column).alias("text"),
    )
    long_enough = repeated_runs(rows).where(F.col("words") >= min_words)
    runs = long_enough.groupBy(*_DOCUMENT).agg(F.sort_array(F.collect_list(F.struct("line", "end"))).alias("runs"))
    joined = rows.join(runs, _DOCUMENT, "left").withColumn("lines", F.split("text", "\n"))
    found = F.coalesce("runs", F.array().cast("array<struct<line: int, end: int>>"))
    # Maximal copies may overlap, but both their starts and their ends rise. What stays lies between them.
    starts = F.concat(F.transform(found, lambda run: run["line"]), F.array(F.size("lines")))
    kept = F.flatten(F.transform(starts, lambda start, i: F.slice(
        "lines", F.coalesce(F.get(found, i - 1)["end"], F.lit(-1)) + 2,
        F.greatest(start - F.coalesce(F.get(found, i - 1)["end"], F.lit(-1)) - 1, F.lit(0)),
    )))
    copied = F.col("runs").isNotNull()
    n_lines = F.when(F.col("text").isNull(), 0).otherwise(F.size("lines"))
    return joined.select(
        F.col("key").alias(key), n_lines.cast("bigint").alias("n_lines"),
        F.when(copied, n_lines - F.size(kept)).otherwise(0).cast("bigint").alias("n_removed"),
        F.size(found).cast("bigint").alias("n_runs"),
        F.when(copied, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("kept_text"),
    )
