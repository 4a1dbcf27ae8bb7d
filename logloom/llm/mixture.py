"""Mix sources to target weights with a token budget.

Documents belong to the leaves of a tree, by default domain, language and
source. A budget of tokens flows from the root to the leaves in proportion to
the weights of siblings. No node gets more than ``max_epochs`` times its
tokens; what it cannot use goes to its siblings in proportion to their
weights, and to the siblings of an ancestor only when all of them are full.

A leaf spends its budget in epochs. Whole epochs take every document once;
the last one takes a prefix of the documents in an order seeded for that
epoch, as many as fit the tokens left. The prefix of a very large leaf is found from
token sums over bins of about ``BIN`` documents, and only the bin in which the
budget ends is looked at in detail.

Odd input: NULL is a branch of its own at every level; a NULL or empty text
has no tokens and comes with each whole epoch of its leaf; rows that repeat an
id in a leaf are taken or left together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.arrays import stored

#: Documents in one bin of a leaf's order.
BIN = 1000
_RANGE = 1 << 40


def word_count(column: str = "text") -> Column:
    """Words of a text, separated by ASCII white space."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _weight(path: list[str], weights: Mapping[tuple, float]) -> Column:
    """The weight that ``weights`` gives to a node's path; 1 if it gives none."""
    found = F.lit(1.0)
    for key, weight in weights.items():
        if len(key) == len(path):
            same = [F.col(name).eqNullSafe(F.lit(value)) for name, value in zip(path, key, strict=True)]
            found = F.when(F.expr("true") if not same else _all(same), F.lit(float(weight))).otherwise(found)
    return found


def _all(tests: list[Column]) -> Column:
    result = tests[0]
    for test in tests[1:]:
        result = result & test
    return result


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple, float], budget: float, max_epochs: float) -> DataFrame:
    """``leaves`` (levels, tokens, ...) with ``budget``, the tokens that each may spend.

    Siblings fill up in the order of capacity to weight: one that is full at its
    share leaves the rest to those after it.
    """
    nodes = leaves.withColumn("budget", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[: depth - 1]
        level = nodes.groupBy(*path).agg(F.first("budget").alias("given"), (F.sum("tokens") * float(max_epochs)).alias("room"))
        level = level.withColumn("weight", _weight(path, weights))
        level = level.withColumn("room", F.when(F.col("weight") > 0, F.col("room")).otherwise(0.0))
        order = [F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(-1.0), *map(F.col, path)]
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        before = siblings.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        after = siblings.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
        level = level.withColumn("left", F.greatest(F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0)), F.lit(0.0)))
        level = level.withColumn("rate", F.try_divide("left", F.sum("weight").over(after)))
        full = F.col("room") <= F.col("weight") * F.coalesce("rate", F.lit(0.0))
        # The first sibling that is not full sets the rate for all after it.
        rate = F.min(F.when(~full, F.struct(*[o.alias(f"o{i}") for i, o in enumerate(order)], "rate"))).over(siblings)["rate"]
        level = level.withColumn("spent", F.when(full, F.col("room")).otherwise(F.col("weight") * rate))
        spent = level.select(*[F.col(p).alias(f"__{p}") for p in path], "spent")
        same = _all([F.col(p).eqNullSafe(F.col(f"__{p}")) for p in path])
        nodes = nodes.join(spent, same).withColumn("budget", F.col("spent")).drop("spent", *[f"__{p}" for p in path])
    return nodes


def mix_sources(
    docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], tokens: Column | None = None,
    budget: float | None = None, max_epochs: float = 4.0, seed: int = 0, key: str = "doc_id",
) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, with ``epoch`` (from 1) and ``n_tokens``, which replace columns of those names.

    ``levels`` names the tree's levels from the root and how a row gets its
    branch; ``weights`` maps a path of branches to its weight among its
    siblings (1 if absent). ``budget`` defaults to the tokens that there are.
    """
    path = [f"__level{i}" for i in range(len(levels))]
    marked = docs.withColumns({name: column.cast("string") for name, column in zip(path, levels.values(), strict=True)})
    marked = marked.withColumns({"__tokens": word_count() if tokens is None else tokens, "__id": F.coalesce(F.col(key).cast("bigint"), F.lit(-1))})
    narrow = stored(marked.select(*path, F.col("__tokens").alias("tokens"), F.col("__id").alias("id")), "tokens")

    leaves = narrow.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n"))
    if budget is None:
        budget = narrow.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, path, weights, budget, max_epochs)
    # Budgets a rounding error short of whole epochs count as whole.
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(F.lit(1))
    plan = plan.withColumn("whole", whole.cast("int")).withColumn("rest", F.col("budget") - F.col("whole") * F.col("tokens") + 1e-6)
    plan = stored(plan.withColumn("bins", F.ceil(F.col("n") / BIN)).select(*[F.col(p).alias(f"p{p}") for p in path], "whole", "rest", "bins"), "plan")
    own = _all([F.col(p).eqNullSafe(F.col(f"p{p}")) for p in path])
    turn = F.pmod(F.xxhash64("id", F.col("whole") + F.lit(seed)), F.lit(_RANGE))
    binned = F.floor(turn * F.col("bins") / _RANGE)

    placed = narrow.join(plan, own).select(*path, "tokens", "id", "rest", turn.alias("turn"), binned.alias("bin"))
    sums = placed.groupBy(*path, "bin").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    upto = F.sum("sum").over(Window.partitionBy(*path).orderBy("bin"))
    ends = sums.withColumn("upto", upto).where("upto > rest").groupBy(*path).agg(F.min(F.struct("bin", (F.col("rest") - F.col("upto") + F.col("sum")).alias("room"))).alias("end"))
    ends = stored(ends.select(*[F.col(p).alias(f"p{p}") for p in path], F.col("end.bin").alias("last_bin"), F.col("end.room").alias("room")), "ends")
    detail = placed.join(ends, own & (F.col("bin") == F.col("last_bin")))
    detail = detail.withColumn("upto", F.sum("tokens").over(Window.partitionBy(*path).orderBy("turn", "id")))
    cuts = detail.where("upto <= room").groupBy(*path).agg(F.max(F.struct("turn", "id")).alias("cut"))
    cuts = cuts.select(*[F.col(p).alias(f"c{p}") for p in path], "cut")
    cut_of = _all([F.col(f"p{p}").eqNullSafe(F.col(f"c{p}")) for p in path])
    ends = ends.join(cuts, cut_of, "left").select(*[F.col(f"p{p}").alias(f"e{p}") for p in path], "last_bin", "cut")
    plan = stored(plan.join(ends, _all([F.col(f"p{p}").eqNullSafe(F.col(f"e{p}")) for p in path]), "left"), "cuts").drop(*[f"e{p}" for p in path])

    # A leaf without a last bin has room for all that is left, which is nothing or everything.
    chosen = marked.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *path, "__tokens", F.col("__id").alias("id")).join(plan, own)
    early = F.coalesce(binned < F.col("last_bin"), F.col("rest") > 1e-3)
    last = (binned == F.col("last_bin")) & (F.struct(turn.alias("turn"), F.col("id").alias("id")) <= F.col("cut"))
    copies = F.col("whole") + F.when(early | F.coalesce(last, F.lit(False)), 1).otherwise(0)
    taken = chosen.withColumn("__copies", copies).where("__copies > 0")
    return taken.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in ("epoch", "n_tokens")],
        F.explode(F.sequence(F.lit(1), F.col("__copies"))).alias("epoch"), F.col("__tokens").alias("n_tokens"),
    )
