"""Whiten embeddings: centred, uncorrelated components with unit variance.

Entries are first put on a grid of whole numbers, so counts and sums are exact
and do not depend on how Spark deals the rows. The fit covers each distinct
vector once. Its covariance is summed in Spark after centring; only this
matrix, dimensions squared, reaches Spark's driver. There it is taken apart by
spectral divide and conquer: the polar factor of the matrix less a shift,
computed by QDWH iterations, gives the projector onto the eigenvectors above
the shift. Both invariant subspaces are split again until single components
are left. The components are then broadcast and applied to every row.

Odd input: vectors that are NULL, empty, or hold a NULL, non-finite or huge
entry (2^40 grid steps or more) are dropped, and so are those of another
length than most. Components without variance are left out, so an empty table
or a table of equal vectors gives no rows. Rows that repeat an id are each
returned. A deviation that does not fit 64 bits is NULL.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.arrays import stored

_EPS = np.finfo(np.float64).eps
_HUGE = 1 << 40
#: Rows whose products are formed at once.
_BLOCK = 8192


# ---------------------------------------------------------------- eigenvectors


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley iterations."""
    x = a / np.linalg.norm(a)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))
    except np.linalg.LinAlgError:
        low = 0.0
    low = min(max(low, _EPS), 1.0)
    one = np.eye(len(a))
    for _ in range(20):
        root = np.cbrt(4 * (1 - low**2) / low**4)
        first = np.sqrt(1 + root)
        p = first + np.sqrt(max(8 - 4 * root + 8 * (2 - low**2) / (low**2 * first), 0.0)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        if r > 100:
            both, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, one]))
            step = (p - q / r) / np.sqrt(r) * both[: len(a)] @ both[len(a) :].T
        else:
            step = (p - q / r) * np.linalg.solve(one + r * x @ x, x)
        new = q / r * x + step
        new = (new + new.T) / 2
        moved = np.linalg.norm(new - x)
        x, low = new, min(low * (p + q * low**2) / (1 + r * low**2), 1.0)
        if 1 - low < 10 * _EPS and moved < 1e-10:
            break
    return x


def _split(a: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of two invariant subspaces, the one with larger eigenvalues first; None if all are equal."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if spread <= size * _EPS * scale:
        return None
    start = np.random.default_rng(size).normal(size=(size, size))
    best, left = None, np.inf
    # The mean lies between the eigenvalues; another shift helps where one of them is too close to it.
    for shift in (0, 0.15, -0.15, 0.3, -0.3, 0.5, -0.5):
        projector = (polar_factor(a - (mean + shift * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            basis, _ = np.linalg.qr(np.hstack([projector @ start[:, :rank], start[:, rank:] - projector @ start[:, rank:]]))
            high, low = basis[:, :rank], basis[:, rank:]
            coupled = np.linalg.norm(low.T @ a @ high)
            if coupled < left:
                best, left = (high, low), coupled
            if coupled <= 10 * size * _EPS * scale:
                break
    return best


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, unit eigenvectors as columns) of a symmetric matrix, largest first."""
    scale = np.linalg.norm(a)
    done, open_ = [], [np.eye(len(a))]
    while open_:
        basis = open_.pop()
        parts = _split(basis.T @ a @ basis, scale) if basis.shape[1] > 1 else None
        if parts is None:
            done.append(basis)
        else:
            open_ += [basis @ part for part in parts]
    vectors, _ = np.linalg.qr(np.hstack(done)) if done else (np.eye(0), None)
    values = np.einsum("ij,ik,kj->j", vectors, a, vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


# ---------------------------------------------------------------- sums over all rows


def on_grid(column: str, steps: int = 64, origin: int = 1_000_000) -> Column:
    """A vector's entries as whole numbers, ``steps`` to a unit and counted from ``-origin``; NULL if one is unusable."""
    entry = F.transform(column, lambda c: F.floor(c.cast("double") * steps))
    fits = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double") * steps) < _HUGE, F.lit(False)))
    return F.when(fits & (F.size(column) > 0), F.transform(entry, lambda c: c + origin))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class _Centre:
    """The exact mean of the fitted vectors."""

    def __init__(self, count: int, sums: np.ndarray) -> None:
        self.count, self.sums = count, sums

    def away(self, rows: np.ndarray) -> np.ndarray:
        """Distance from the mean times the count, in whole numbers."""
        return rows * self.count - self.sums


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            own = _matrix(batch["x"]).sum(0)
            total = own if total is None else total + own
    if total is not None:
        yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total)], ["i", "total"])


def _products(centre: _Centre, weights: np.ndarray | None = None):
    """Sums of products of all pairs of centred entries, or of the components that ``weights`` make of them."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for low in range(0, batch.num_rows, _BLOCK):
                rows = centre.away(_matrix(batch["x"].slice(low, _BLOCK))) / centre.count
                if weights is not None:
                    rows = rows @ weights
                total = total + rows.T @ rows
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.record_batch([pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)), pa.array(total[i, j])], ["i", "j", "total"])

    return products


def _covariance(fit: DataFrame, centre: _Centre, weights: np.ndarray | None = None) -> np.ndarray:
    size = len(centre.sums) if weights is None else weights.shape[1]
    cells = fit.mapInArrow(_products(centre, weights), "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total"))
    out = np.zeros((size, size))
    for i, j, total in cells.collect():
        out[i, j] = out[j, i] = total / centre.count
    return out


def _whiten(centre: _Centre, weights: np.ndarray):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width = weights.shape[1]
        for batch in batches:
            for low in range(0, batch.num_rows, _BLOCK):
                some = batch.slice(low, _BLOCK)
                away = centre.away(_matrix(some["x"]))
                # Estimated in floating point first: squares beyond 64 bits would wrap around.
                fits = (away.astype(np.float64) ** 2).sum(1) < 2.0**62
                deviation = np.where(fits, (away**2).sum(1), 0)
                rows = np.repeat(np.arange(len(some)), width)
                yield pa.record_batch(
                    [some["key"].take(pa.array(rows)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(some))),
                     pa.array(deviation[rows], mask=~fits[rows]), pa.array((away / centre.count @ weights).ravel())],
                    ["key", "component", "deviation", "whitened"],
                )

    return whiten


def whiten_vectors(
    vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = 16, steps: int = 64, origin: int = 1_000_000
) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) for every usable row and component.

    ``n`` counts the distinct vectors fitted on; ``deviation`` is the squared
    distance from their mean times n^2, in grid steps; ``whitened`` is the
    row's value of the component; ``explained`` is the component's share of the
    variance; ``identity_error`` says how far the covariance of the whitened
    vectors is from the identity matrix.
    """
    schema = "key bigint, component int, deviation bigint, whitened double"
    rows = vectors.select(F.col(key).cast("bigint").alias("key"), on_grid(column, steps, origin).alias("x")).where("x is not null")
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1).collect()
    rows = rows.where(F.size("x") == (lengths[0]["length"] if lengths else 0))
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    sums = dict(fit.mapInArrow(_sums, "i int, total bigint").groupBy("i").agg(F.sum("total")).collect())
    centre = _Centre(fit.count(), np.array([sums[i] for i in range(len(sums))], np.int64))

    covariance = _covariance(fit, centre) if sums else np.zeros((0, 0))
    values, parts = eigenvectors(covariance)
    kept = np.flatnonzero(values > len(values) * _EPS * values.max(initial=0))[:components]
    weights = parts[:, kept] / np.sqrt(values[kept])
    shares = values[kept] / max(np.trace(covariance), _EPS)
    if len(kept):
        error = float(np.abs(_covariance(fit, centre, weights) - np.eye(len(kept))).max())
        done = rows.mapInArrow(_whiten(centre, weights), schema)
    else:
        error, done = 0.0, vectors.sparkSession.createDataFrame([], schema)
    explained = F.element_at(F.array(*[F.lit(float(s)) for s in shares]), F.col("component")) if len(kept) else F.lit(0.0)
    return done.select(
        F.col("key").alias(key), "component", F.lit(centre.count).cast("bigint").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"),
    )
