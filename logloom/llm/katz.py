"""Score texts with a Katz backoff language model of the corpus itself.

The model predicts each word from the ``order`` - 1 words before it. An n-gram
that was seen in training gets its share of the counts of its context,
discounted by Good-Turing: one seen r times counts as r * d(r), with d taken
from how many n-grams of that length were seen once, twice and so on. What the
discounts free is given to all words not seen after that context, in proportion
to their probability after the context without its first word, which is found in
the same way, down to single words. The backoff weight alpha makes the
probabilities after every context sum to one. Single words are discounted in the
same way, and what they free is the probability of a word that training never
saw. Counts above ``MOST`` lose as much as a count of ``MOST`` does, so that no
context is left without a share for unseen words. Where counts are too few for
Good-Turing, every count loses one half.

Texts are encoded once into blocks of a few megabytes, stored by block. Each
block sends its distinct words, then its distinct pairs, and so on up to the
order, to the hash partition that counts them, and gets the totals back; a
frequent context is split over several partitions. So counts cover all training texts, no table of them is
broadcast or gathered, and only sums travel for very frequent words. The first
answer also numbers the words, frequent ones low, so that pairs travel as short
numbers instead of hashes.

Words are runs of characters other than ASCII white space, A-Z in lower case;
an end mark follows each text and counts as a token. Odd input: a NULL or
empty text is an end mark alone; every row is judged by itself; without
training texts all words are unseen.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import Words, bucket_count, mix, slices, stored, text_bytes
from logloom.session import new_work_dir

#: The largest count with a Good-Turing discount of its own.
MOST = 5
_BEGIN, _END = np.uint64(1), np.uint64(2)
#: Bytes of text in a block; n-grams that repeat within it travel once.
BLOCK_BYTES = 8 << 20
_BLOCK = "block bigint, doc_ids array<bigint>, train binary, bounds binary, tokens binary, vocabulary binary"
_ANSWER = "block bigint, bucket int, counts binary, ids binary, kinds binary, mass binary, stats array<bigint>"


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all first bytes, then all second bytes, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(dtype).ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as positions in their block's vocabulary, each between a begin and an end mark."""
    part = TaskContext.get().partitionId()
    for i, batch in enumerate(slices(batches, "text", BLOCK_BYTES)):
        words = Words(*text_bytes(batch["text"], lower=True))
        bounds = words.first + 2 * np.arange(len(words.first))
        hashes = np.full(bounds[-1], _BEGIN, np.uint64)
        hashes[bounds[1:] - 1] = _END
        inside = np.ones(len(hashes), bool)
        inside[bounds[1:] - 1] = inside[bounds[:-1]] = False
        hashes[inside] = words.hashes
        vocabulary, tokens, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        # Frequent words come first, which makes the positions short.
        order = np.argsort(-counts, kind="stable")
        place = np.empty(len(order), np.int32)
        place[order] = np.arange(len(order))
        train = batch["train"].to_numpy(zero_copy_only=False).astype(bool)
        values = [(part << 32) + i, batch["doc_id"].to_pylist(), train.tobytes(), bounds.tobytes(), packed(place[tokens]), vocabulary[order].tobytes()]
        types = [pa.int64(), pa.list_(pa.int64())] + [pa.binary()] * 4
        yield pa.record_batch([pa.array([v], t) for v, t in zip(values, types, strict=True)], ["block", "doc_ids", "train", "bounds", "tokens", "vocabulary"])


class Block:
    """One block of texts, with its distinct words."""

    def __init__(self, row: dict) -> None:
        self.doc_ids = row["doc_ids"]
        self.bounds = np.frombuffer(row["bounds"], np.int64)
        self.tokens = unpacked(row["tokens"], np.int32)
        self.vocabulary = np.frombuffer(row["vocabulary"], np.uint64)
        self.train = np.repeat(np.frombuffer(row["train"], bool), np.diff(self.bounds))

    def word_request(self, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(order of the words by bucket, each bucket's bounds, training counts)."""
        target = (mix(self.vocabulary) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        counts = np.bincount(self.tokens[self.train], minlength=len(self.vocabulary)).astype(np.int32)
        return order, np.searchsorted(target[order], np.arange(buckets + 1)), counts

    def word_answers(self, answers: list[dict], buckets: int, name: str) -> np.ndarray:
        """What the answers say of each word of the vocabulary: its training ``counts`` or its number in ``ids``."""
        order, cuts, _ = self.word_request(buckets)
        found = np.zeros(len(order), np.int64)
        for a in answers:
            found[order[cuts[a["bucket"]] : cuts[a["bucket"] + 1]]] = unpacked(a[name], np.int64)
        return found


class Discounts:
    """What a count keeps after Good-Turing discounting."""

    def __init__(self, kinds: list[int]) -> None:
        """``kinds[r - 1]`` is how many n-grams were seen r times, for r up to ``MOST`` + 1."""
        lost = []
        rest = (MOST + 1) * kinds[MOST] / kinds[0] if kinds[0] else 1.0
        for r in range(1, MOST + 1):
            keep = ((r + 1) * kinds[r] / (r * kinds[r - 1]) - rest) / (1 - rest) if kinds[r - 1] and rest < 1 else 0.0
            lost.append(r * (1 - keep) if 0 < keep < 1 else 0.5)
        #: By count, from 0; the last holds for all larger counts.
        self.lost = np.array([0.0, *lost, lost[-1]])

    def kept(self, counts: np.ndarray) -> np.ndarray:
        return counts - self.lost[np.minimum(counts, MOST + 1)]


class Unigrams:
    """Probabilities of single tokens from training counts."""

    def __init__(self, stats: list[int]) -> None:
        self.tokens, self.words, *kinds = stats
        self.discounts = Discounts(kinds)
        often = self.words - sum(kinds[:MOST])
        freed = float(np.dot(self.discounts.lost[1:], [*kinds[:MOST], often]))
        self.unseen = freed / self.tokens if self.tokens else 1.0

    def probability(self, totals: np.ndarray) -> np.ndarray:
        return np.where(totals > 0, self.discounts.kept(totals) / max(self.tokens, 1), self.unseen)


class Singles:
    """The words of a block as n-grams of length one.

    ``at`` is the n-gram that ends at each token, or -1 if its text starts too
    late for one; ``totals``, ``names`` and ``chance`` are each n-gram's training
    count, its name in all blocks, and its last word's probability after the others.
    """

    def __init__(self, block: Block, row: dict, buckets: int, unigrams: Unigrams) -> None:
        self.at = block.tokens.astype(np.int64)
        self.totals, self.names = (block.word_answers(row["answers_1"], buckets, name) for name in ("counts", "ids"))
        self.chance = unigrams.probability(self.totals)


class Longer:
    """The distinct n-grams of a block that are one word longer than those ``below``."""

    def __init__(self, block: Block, words: Singles, below: Singles | Longer) -> None:
        self.words, self.below = words, below
        inside = np.ones(len(block.tokens), bool)
        inside[block.bounds[:-1]] = False
        inside[1:] &= below.at[:-1] >= 0
        ends = np.flatnonzero(inside)
        width = len(words.totals)
        coded, first, which = np.unique(below.at[ends - 1] * width + words.at[ends], return_index=True, return_inverse=True)
        self.context, self.word = coded // width, coded % width
        #: The same n-gram without its first word.
        self.shorter = below.at[ends[first]]
        self.at = np.full(len(block.tokens), -1)
        self.at[ends] = which
        self.train = np.bincount(which[block.train[ends]], minlength=len(coded)).astype(np.int32)
        self.names = mix(below.names[self.context].astype(np.uint64) + mix(words.names[self.word].astype(np.uint64))).astype(np.int64)

    def request(self, buckets: int, tokens: int):
        """Where n-grams and contexts go: a context with more than a bucket's share of tokens is split."""
        parts = 1 + self.below.totals * buckets // max(tokens, 1)
        own = np.unique(self.context)
        heads = np.repeat(own, parts[own])
        sub = np.arange(len(heads)) - np.repeat(np.cumsum(parts[own]) - parts[own], parts[own])
        head_target = self._target(heads, sub, buckets)
        names = self.words.names[self.word].astype(np.uint64)
        part = (mix(names + np.uint64(9)) % parts[self.context].astype(np.uint64)).astype(np.int64)
        target = self._target(self.context, part, buckets)
        head_order, order = np.argsort(head_target, kind="stable"), np.argsort(target, kind="stable")
        every = np.arange(buckets + 1)
        return heads[head_order], np.searchsorted(head_target[head_order], every), order, np.searchsorted(target[order], every)

    def _target(self, context: np.ndarray, part: np.ndarray, buckets: int) -> np.ndarray:
        return (mix(mix(self.below.names[context].astype(np.uint64)) ^ mix(part.astype(np.uint64))) % np.uint64(buckets)).astype(np.int64)

    def learn(self, answers: list[dict], buckets: int, tokens: int, discounts: Discounts) -> None:
        """Take the totals from the answers, and from them the probabilities."""
        heads, head_cuts, order, cuts = self.request(buckets, tokens)
        before = self.below.totals
        self.totals = np.zeros(len(order), np.int64)
        kinds, mass = np.zeros((len(before), MOST + 1)), np.zeros(len(before))
        for a in answers:
            b = a["bucket"]
            self.totals[order[cuts[b] : cuts[b + 1]]] = unpacked(a["counts"], np.int64)
            # One bucket may hold two parts of a context; they get the same sums once.
            head, once = np.unique(heads[head_cuts[b] : head_cuts[b + 1]], return_index=True)
            kinds[head] += unpacked(a["kinds"], np.int32).reshape(-1, MOST + 1)[once]
            mass[head] += unpacked(a["mass"], np.float64)[once]
        freed = kinds @ discounts.lost[1:]
        with np.errstate(divide="ignore", invalid="ignore"):
            alpha = np.where(before > 0, freed / before / np.maximum(1 - mass, 1e-12), 1.0)
            known = discounts.kept(self.totals) / before[self.context]
        self.chance = np.where(self.totals > 0, known, alpha[self.context] * self.below.chance[self.shorter])


def _grams(block: Block, row: dict, buckets: int, unigrams: Unigrams, discounts: list[Discounts]) -> list[Singles | Longer]:
    """The block's n-grams of each length that has been counted, from one word up."""
    found: list[Singles | Longer] = [Singles(block, row, buckets, unigrams)]
    for length, lost in enumerate(discounts, 2):
        longer = Longer(block, found[0], found[-1])
        longer.learn(row[f"answers_{length}"], buckets, unigrams.tokens, lost)
        found.append(longer)
    return found


def _stats(counts: np.ndarray) -> list[int]:
    """Tokens, kinds, and kinds seen once, twice, ... up to ``MOST`` + 1 times."""
    return [int(counts.sum()), int((counts > 0).sum()), *np.bincount(np.minimum(counts, MOST + 2), minlength=MOST + 3)[1 : MOST + 2].tolist()]


def _record(rows: list[dict], schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r.get(n) for r in rows], t) for n, t in schema], [n for n, _ in schema])


_ASK = [("bucket", pa.int32()), ("block", pa.int64()), ("heads", pa.binary()), ("sizes", pa.binary()), ("words", pa.binary()), ("chances", pa.binary()), ("counts", pa.binary())]
_REPLY = [("block", pa.int64()), ("bucket", pa.int32()), ("counts", pa.binary()), ("ids", pa.binary()), ("kinds", pa.binary()), ("mass", pa.binary()), ("stats", pa.list_(pa.int64()))]
_REQUEST = "bucket int, block bigint, heads binary, sizes binary, words binary, chances binary, counts binary"


def _ask_words(buckets: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                order, cuts, counts = block.word_request(buckets)
                rows = []
                for bucket in np.flatnonzero(np.diff(cuts)).tolist():
                    own = order[cuts[bucket] : cuts[bucket + 1]]
                    rows.append({"bucket": bucket, "block": row["block"], "words": block.vocabulary[own].tobytes(), "counts": packed(counts[own])})
                yield _record(rows, _ASK)

    return ask


def _count_words(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [row for batch in batches for row in batch.to_pylist()]
        if not asked:
            return
        words = np.concatenate([np.frombuffer(r["words"], np.uint64) for r in asked])
        counts = np.concatenate([unpacked(r["counts"], np.int32) for r in asked])
        kinds, which = np.unique(words, return_inverse=True)
        totals = np.bincount(which, counts, len(kinds)).astype(np.int64)
        # Buckets take turns in the numbering, so no two words get the same number.
        ids = np.empty(len(kinds), np.int64)
        ids[np.argsort(-totals, kind="stable")] = np.arange(len(kinds)) * buckets + asked[0]["bucket"]
        at = 0
        for r in asked:
            own = which[at : at + len(r["words"]) // 8]
            yield _record([{"block": r["block"], "bucket": r["bucket"], "counts": packed(totals[own]), "ids": packed(ids[own])}], _REPLY)
            at += len(own)
        # The begin mark is a context, never a token.
        yield _record([{"stats": _stats(totals[kinds != _BEGIN])}], _REPLY)

    return count


def _ask_longer(buckets: int, unigrams: Unigrams, discounts: list[Discounts]):
    """Ask for the n-grams one word longer than those counted so far."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                grams = _grams(block, row, buckets, unigrams, discounts)
                ids, below = grams[0].names, grams[-1]
                longer = Longer(block, grams[0], below)
                heads, head_cuts, order, cuts = longer.request(buckets, unigrams.tokens)
                for bucket in np.flatnonzero(np.diff(head_cuts)).tolist():
                    own, head = order[cuts[bucket] : cuts[bucket + 1]], heads[head_cuts[bucket] : head_cuts[bucket + 1]]
                    # N-grams are sent context by context, in the order of the contexts sent.
                    place = np.searchsorted(head, longer.context[own])
                    yield _record([{
                        "bucket": bucket, "block": row["block"], "heads": packed(below.names[head]),
                        "sizes": packed(np.bincount(place, minlength=len(head)).astype(np.int32)), "words": packed(ids[longer.word[own]]),
                        "chances": packed(below.chance[longer.shorter[own]]), "counts": packed(longer.train[own]),
                    }], _ASK)

    return ask


def _count_longer():
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [row for batch in batches for row in batch.to_pylist()]
        if not asked:
            return
        heads = [unpacked(r["heads"], np.int64) for r in asked]
        sizes = [unpacked(r["sizes"], np.int32) for r in asked]
        contexts, head = np.unique(np.concatenate(heads), return_inverse=True)
        context = np.repeat(head, np.concatenate(sizes))
        words = np.concatenate([unpacked(r["words"], np.int64) for r in asked]).astype(np.uint64)
        kinds, first, which = np.unique(mix(words + mix(context.astype(np.uint64))), return_index=True, return_inverse=True)
        del words
        totals = np.bincount(which, np.concatenate([unpacked(r["counts"], np.int32) for r in asked]), len(kinds)).astype(np.int64)
        seen = np.flatnonzero(totals)
        after, share = context[first[seen]], np.minimum(totals[seen], MOST + 1) - 1
        table = np.bincount(after * (MOST + 1) + share, minlength=len(contexts) * (MOST + 1)).reshape(-1, MOST + 1).astype(np.int32)
        chances = np.concatenate([unpacked(r["chances"], np.float64) for r in asked])[first[seen]]
        mass = np.bincount(after, chances, len(contexts))
        at = head_at = 0
        for r, own_heads, own_sizes in zip(asked, heads, sizes, strict=True):
            size, many = int(own_sizes.sum()), len(own_heads)
            own = head[head_at : head_at + many]
            yield _record([{
                "block": r["block"], "bucket": r["bucket"], "counts": packed(totals[which[at : at + size]]),
                "kinds": packed(table[own]), "mass": packed(mass[own]),
            }], _REPLY)
            at, head_at = at + size, head_at + many
        yield _record([{"stats": _stats(totals)}], _REPLY)

    return count


def _score(buckets: int, unigrams: Unigrams, discounts: list[Discounts]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                grams = _grams(block, row, buckets, unigrams, discounts)
                totals, later = grams[0].totals, np.ones(len(block.tokens), bool)
                later[block.bounds[:-1]] = False
                # Each token is judged by the longest n-gram that its text has room for.
                chance = np.zeros(len(later))
                for g in grams:
                    chance = np.where(g.at >= 0, g.chance[g.at] if len(g.chance) else 0, chance)
                each = np.log10(chance[later])
                # Sums over each text's tokens, without its begin mark.
                starts = block.bounds - np.arange(len(block.bounds))
                count = totals[block.tokens[later]]
                n_tokens = np.diff(starts)
                base = np.add.reduceat(np.log10(count + 1.0), starts[:-1]) - n_tokens * np.log10(unigrams.tokens + unigrams.words + 1)
                columns = [
                    pa.array(block.doc_ids, pa.int64()), pa.array(np.frombuffer(row["train"], bool)), pa.array(n_tokens),
                    pa.array(np.add.reduceat((count > 0).astype(np.int64), starts[:-1])), pa.array(np.full(len(n_tokens), unigrams.tokens, np.int64)),
                    pa.array(base), pa.array(np.add.reduceat(each, starts[:-1])),
                ]
                yield pa.record_batch(columns, ["doc_id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def _sums(answers: DataFrame) -> list[int]:
    sums = answers.where("stats is not null").agg(*[F.sum(F.get("stats", F.lit(i))) for i in range(MOST + 3)]).first()
    return [int(x or 0) for x in sums]


def _with_answers(blocks: DataFrame, buckets: int, answers: DataFrame, name: str, *fields: str) -> DataFrame:
    """The blocks, each with the list of its answers, which travel once: straight to the bucket that holds the block."""
    own = answers.where("block is not null").select("block", "bucket", *fields).repartition(buckets, "block")
    of_block = own.groupBy("block").agg(F.collect_list(F.struct("bucket", *fields)).alias(name))
    return blocks.join(of_block.hint("merge"), "block")


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", column: str = "text", order: int = 3) -> DataFrame:
    """(key, trained, n_tokens, n_known, train_tokens, base_score, score) for every row.

    ``training`` marks the rows that the model learns from. ``score`` is the
    model's log10 probability of the text, each word judged by up to ``order`` - 1
    words before it; ``base_score`` is that of single tokens with one added to
    every count.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("bigint").alias("doc_id"), F.coalesce(training, F.lit(False)).alias("train"), F.col(column).alias("text"))
    buckets = bucket_count(spark, rows)
    # A bucketed table, so that joins with a block's answers leave the texts where they are.
    table = f"texts_{uuid.uuid4().hex}"
    path = new_work_dir(spark, table)
    rows.mapInArrow(_blocks, _BLOCK).write.bucketBy(buckets, "block").option("path", path).option("compression", "zstd").saveAsTable(table)
    blocks = spark.table(table)

    asked = blocks.mapInArrow(_ask_words(buckets), _REQUEST).repartitionById(buckets, "bucket")
    words = stored(asked.mapInArrow(_count_words(buckets), _ANSWER), "words")
    unigrams = Unigrams(_sums(words))
    known = _with_answers(blocks, buckets, words, "answers_1", "counts", "ids")
    discounts: list[Discounts] = []
    for length in range(2, order + 1):
        asked = known.mapInArrow(_ask_longer(buckets, unigrams, discounts), _REQUEST).repartitionById(buckets, "bucket")
        longer = stored(asked.mapInArrow(_count_longer(), _ANSWER), "longer")
        discounts = [*discounts, Discounts(_sums(longer)[2:])]
        known = _with_answers(known, buckets, longer, f"answers_{length}", "counts", "kinds", "mass")
    schema = "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    scored = known.mapInArrow(_score(buckets, unigrams, discounts), schema)
    return scored.withColumnRenamed("doc_id", key)
