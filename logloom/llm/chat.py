r"""Format conversations as training text that can be read back without loss.

A conversation is the text of its turns, in order. Each turn follows this grammar::

    turn = "### " role ": " text "</turn>" line-feed

where ``###`` and ``</turn>`` are control strings. Every turn is rendered as it
is and read again by the same parser that readers use. If that does not give
back the turn, because its text holds a control string or something that looks
escaped, the turn is rendered with escapes and read once more. So most texts
stay untouched. Afterwards the whole conversation is read back and compared;
a difference stops the job.

The result keeps each conversation as segments, a text and whether a model
should learn to write it: the text of assistant turns is, everything else
is not. The segments joined are the formatted conversation.

Odd input: a NULL text or role is empty; turns without a number come last;
equal numbers are ordered by role and text; repeated rows are all kept. Rows
without a conversation id form one conversation. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "###", "</turn>"
#: What an escaped text holds instead of the escape sign itself and each control string.
ESCAPES = {"\\": "\\b", CLOSE: "\\t", OPEN: "\\h"}
#: A colon ends the role, so it is escaped there too.
_COLON = "\\c"


def _escape(text: Column) -> Column:
    for plain, escaped in ESCAPES.items():
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _unescape(text: Column) -> Column:
    text = F.replace(text, F.lit(_COLON), F.lit(":"))
    for plain, escaped in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def _header(role: Column) -> Column:
    return F.concat(F.lit(f"{OPEN} "), role, F.lit(": "))


def joined(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(segments["text"], "")


def parse_conversation(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation; a NULL turn stands for one that breaks the grammar."""
    def turn(piece: Column) -> Column:
        start, colon = len(OPEN) + 2, F.instr(piece, ": ")
        role, said = F.substring(piece, F.lit(start), colon - start), F.substring(piece, colon + 2, F.length(piece))
        inner = F.substring(piece, F.lit(start), F.length(piece))
        fits = F.startswith(piece, F.lit(f"{OPEN} ")) & (colon > 0) & ~F.contains(inner, F.lit(OPEN)) & ~F.contains(inner, F.lit(CLOSE))
        return F.when(fits, F.struct(_unescape(role).alias("role"), _unescape(said).alias("text")))

    pieces = F.split(text, f"{CLOSE}\n")
    turns = F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)
    # Whatever follows the last turn is a turn that never ends.
    return F.when(F.element_at(pieces, -1) == "", turns).otherwise(F.concat(turns, F.array(F.lit(None).cast("struct<role:string,text:string>"))))


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(key, segments array<struct<text, loss>>), one row for each conversation."""
    given = turns.select(
        F.col(key).alias("key"), F.col(turn).alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    )
    read = parse_conversation(F.concat(_header(F.col("role")), "text", F.lit(f"{CLOSE}\n")))
    tried = given.withColumn("same", F.coalesce(read == F.array(F.struct("role", "text")), F.lit(False)))
    escaped_role = F.replace(_escape(F.col("role")), F.lit(":"), F.lit(_COLON))
    rendered = tried.select(
        "key", "turn", "role", "text",
        _header(F.when(F.col("same"), F.col("role")).otherwise(escaped_role)).alias("header"),
        F.when(F.col("same"), F.col("text")).otherwise(_escape(F.col("text"))).alias("body"),
    )
    order = F.struct(F.col("turn").isNull().alias("last"), "turn", "role", "text", "header", "body")
    whole = rendered.groupBy("key").agg(F.sort_array(F.collect_list(order)).alias("turns"))

    def segments(t: Column) -> Column:
        return F.array(
            F.struct(t["header"].alias("text"), F.lit(False).alias("loss")),
            F.struct(t["body"].alias("text"), (t["role"] == "assistant").alias("loss")),
            F.struct(F.lit(f"{CLOSE}\n").alias("text"), F.lit(False).alias("loss")),
        )

    laid = whole.select("key", F.flatten(F.transform("turns", segments)).alias("segments"), "turns")
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    same = F.coalesce(parse_conversation(joined(F.col("segments"))) == source, F.lit(False))
    failed = F.raise_error(F.concat(F.lit("conversation cannot be read back: "), F.col("key").cast("string")))
    return laid.select(F.col("key").alias(key), F.when(same, F.col("segments")).otherwise(failed).alias("segments"))


def conversation_digests(formatted: DataFrame, key: str = "conv_id") -> DataFrame:
    """What formatted conversations hold when read back: turns, and the text that a model learns to write."""
    texts = formatted.select(key, "segments", joined(F.col("segments")).alias("text"))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: _unescape(s["text"]))
    read = texts.select(key, F.length("text").alias("chars"), parse_conversation(F.col("text")).alias("turns"), F.array_join(learned, "").alias("learned"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        key, F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("bigint").alias("formatted_chars"),
    )
