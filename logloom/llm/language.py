"""Identify languages by prediction by partial matching (PPM).

For each language, a tree of byte contexts counts what follows each context
of up to three bytes. A byte that has followed the longest context gets its
share of that context's counts; otherwise the context's escape probability
(method C: distinct followers over followers plus distinct followers) is
paid, and the context one byte shorter decides. Down to a uniform
distribution over bytes, every text so has an exact code length under each
language's frozen counts. The shortest code names the language, and the
score is its share among the languages' text probabilities.

The model is fitted on about ``per_language`` labelled rows of each language,
chosen by a hash of the id. Since the counts are frozen, the recursion is
worked out once for every context and byte, and scoring a byte is one lookup.
ASCII letters count in lower case, digits as one digit and white space as a
space.

Odd input: a NULL text, or one without a letter, is ``und`` with score 0;
every row is judged by itself, and only by its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logloom.llm.arrays import slices, text_bytes

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[49:58] = 48
_FOLD[[9, 10, 11, 12, 13]] = 32
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True


class LanguageModel:
    """Log probabilities of a byte after each context, for several languages."""

    def __init__(self, texts: dict[str, list[str]], least: int = 2) -> None:
        self.languages = sorted(texts)
        joined = [self._fold("".join(f"   {t}" for t in texts[name]).encode()) for name in self.languages]
        seen = np.unique(np.concatenate(joined))
        # Bytes that no text has share class 0.
        self.classes = np.zeros(256, np.int64)
        self.classes[seen] = np.arange(1, len(seen) + 1)
        self.width = width = len(seen) + 1
        coded = [self.classes[x] for x in joined]
        triples = [(x[:-3] * width + x[1:-2]) * width + x[2:-1] for x in coded]
        common = np.zeros(width**3, np.int64)
        for triple in triples:
            common += np.bincount(triple, minlength=width**3)
        long = np.flatnonzero(common >= least)
        # A row for each context of three bytes that is common enough, then one for each of two.
        self.row = (len(long) + np.arange(width**3) % width**2).astype(np.int32)
        self.row[long] = np.arange(len(long))
        tables = [self._fit(x, t, long) for x, t in zip(coded, triples, strict=True)]
        self.table = np.stack(tables, 1).astype(np.float32)

    @staticmethod
    def _fold(data: bytes) -> np.ndarray:
        return _FOLD[np.frombuffer(data, np.uint8)]

    def _fit(self, coded: np.ndarray, triples: np.ndarray, long: np.ndarray) -> np.ndarray:
        width = self.width

        def refine(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
            total, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            return np.where(counts > 0, counts / np.maximum(total + kinds, 1), escape * shorter)

        # A class of unseen bytes shares what is left of the 256 bytes.
        order = np.full((1, width), 1 / 256)
        for length in range(3):
            context = np.zeros(len(coded) - length, np.int64)
            for place in range(length):
                context = context * width + coded[place : place + len(context)]
            counts = np.bincount(context * width + coded[length:], minlength=width ** (length + 1)).reshape(-1, width)
            order = refine(counts, np.tile(order, (len(counts) // len(order), 1)))
        place = np.full(width**3, -1)
        place[long] = np.arange(len(long))
        at = place[triples]
        counts = np.bincount(at[at >= 0] * width + coded[3:][at >= 0], minlength=len(long) * width).reshape(-1, width)
        return np.log(np.concatenate([refine(counts, order[long % width**2]), order])).ravel()

    def lengths(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The log probability of each text in each language."""
        # Three spaces before each text are its first context.
        gaps = 3 * np.arange(1, len(bounds))
        padded = np.full(len(data) + 3 * (len(bounds) - 1), 32, np.uint8)
        padded[np.arange(len(data)) + np.repeat(gaps, np.diff(bounds))] = _FOLD[data]
        coded = self.classes[padded]
        width = self.width
        context = self.row[(coded[:-3] * width + coded[1:-2]) * width + coded[2:-1]]
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        at = context.astype(np.int64) * width + coded[3:]
        starts = bounds[:-1] + gaps - 3
        for low in range(0, len(at), 1 << 18):
            # Texts are summed piece by piece, so a long text needs no long arrays.
            high = min(len(at), low + (1 << 18))
            first, last = np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, high)
            begins = np.clip(starts[first:last], low, None)
            ends = np.clip((starts + np.diff(bounds))[first:last], low, high)
            sums = np.concatenate([np.zeros((1, out.shape[1])), np.cumsum(self.table[at[low:high]], 0, dtype=np.float64)])
            out[first:last] += sums[np.maximum(ends, begins) - low] - sums[begins - low]
        return out


def fit_language_model(
    docs: DataFrame, key: str = "doc_id", column: str = "text", label: str = "lang", per_language: int = 600
) -> LanguageModel:
    """Fit on about ``per_language`` rows of each non-NULL label, or on all if there are fewer."""
    rows = docs.select(F.col(key).alias("key"), F.col(column).alias("text"), F.col(label).cast("string").alias("label"))
    rows = rows.where("label is not null and text is not null")
    share: Column = F.lit(0.0)
    counts = rows.groupBy("label").count().collect()
    for name, count in counts:
        share = F.when(F.col("label") == name, F.lit(per_language / count)).otherwise(share)
    chosen = rows.where(F.pmod(F.xxhash64("key"), F.lit(1_000_003)) < share * 1_000_003).select("label", "text").toPandas()
    texts = {name: some["text"].tolist() for name, some in chosen.groupby("label")}
    return LanguageModel(texts or {"und": [""]})


def _predict(shared):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        names = np.array(model.languages, object)
        for batch in slices(batches, "text", 1 << 20):
            data, bounds = text_bytes(batch["text"])
            sums = model.lengths(data, bounds)
            best = sums.argmax(1)
            score = 1 / np.exp(sums - sums.max(1, keepdims=True)).sum(1)
            letters = np.concatenate([[0], np.cumsum(_LETTER[data])])[bounds]
            for i in np.flatnonzero(letters[1:] == letters[:-1]).tolist():
                if not any(map(str.isalpha, batch["text"][i].as_py() or "")):
                    best[i], score[i] = -1, 0.0
            found = np.where(best < 0, "und", names[best])
            yield pa.record_batch([*batch.columns, pa.array(found, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])

    return predict


def identify_languages(docs: DataFrame, model: LanguageModel, column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, which replace columns of those names."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.drop("lang_pred", "score").withColumnRenamed(column, "text")
    schema = StructType([*rows.schema.fields]).add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(_predict(shared), schema).withColumnRenamed("text", column)
