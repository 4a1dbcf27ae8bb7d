"""Near-duplicate embeddings against all pairs, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from logloom.llm import vectors
from logloom.llm.vectors import near_duplicate_vectors


def test_links_and_groups(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    rows = [(i, (centres[i % 60] + rng.normal(size=16) * 0.15).tolist(), i % 2) for i in range(600)]
    rows += [(600 + i, rows[0][1], 0) for i in range(5)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [1.0, None], [1.0, 2.0]]
    table = spark.createDataFrame([*rows, *[(700 + i, v, 0) for i, v in enumerate(odd)], (800, rows[0][1], None)],
                                  "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT")
    found = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, _, x in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    expected = near.sum(1) - 1
    got = np.array([found[i].n_links for i, _, _ in rows])
    assert (got <= expected).all() and got.sum() >= 0.9 * expected.sum()
    assert all(found[i].n_links == 0 and found[i].kept for i in [*range(700, 706), 800])
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_dense_cell_is_compared_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(vectors, "PART", 50)
    met = []

    def watched(placed):
        met.append(meetings(placed))
        return met[-1]

    meetings = vectors.meetings
    monkeypatch.setattr(vectors, "meetings", watched)
    rng = np.random.default_rng(4)
    rows = [(i, (np.ones(16) + rng.normal(size=16) * 0.01).tolist(), 0) for i in range(1000)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"), recall=1.0).collect()
    assert {(r.n_links, r.component_id) for r in found} == {(999, 0)}
    largest = met[0].groupBy("length", "label", "cell", "part", "visitors").count().agg(F.max("count")).first()[0]
    assert largest <= 4 * 50
