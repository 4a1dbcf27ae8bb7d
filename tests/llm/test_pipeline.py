"""Every stage of the corpus pipeline, on documents made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline as pipeline

OTHERS = ["id", "rest", "score", "lang_pred", "item_ids", "containment", "epoch", "n_tokens", "component_id"]
SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, " + ", ".join(f"{n} STRING" for n in OTHERS)


def _tables(spark, folder):
    rng = random.Random(1)
    words = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(300)] for lang, letters in (("en", "etaoinshr"), ("de", "zwkgpüöäf"))}

    def prose(lang, n=80):
        return " ".join(rng.choices(words[lang], k=n))

    item, near = prose("en", 20), prose("en").split()
    texts = {i: (prose(lang), lang) for i, lang in enumerate(["en", "de"] * 40)}
    texts |= {100: (None, "en"), 101: ("12 345 --", None), 102: (" ".join(near), "en"), 103: (" ".join([*near, "end"]), "en"),
              104: (f"{prose('en')} {item} {prose('en')}", "en"), 105: (prose("de"), None)}
    rows = [(i, text, lang, f"s{i % 3}", *[f"{n}{i}" for n in OTHERS]) for i, (text, lang) in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return {r[0]: r for r in rows}


def test_stages_keep_what_they_should_and_all_columns(spark, scratch):
    assert "TOKENIZER_DIR" in os.environ
    given = _tables(spark, scratch)
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), dict(given)
    gone = {"language ID": {100, 101}, "n-gram Jaccard join": {103}, "benchmark decontamination": {104}}
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, scratch)
        assert out.columns == docs.columns
        kept = {r.doc_id: r for r in out.collect()}
        left = {i: r for i, r in left.items() if i not in gone.get(name, ())}
        # The mixture may take a document several times or leave it out.
        assert set(kept) <= set(left) if name.startswith("mixing") else set(kept) == set(left)
        for i, r in kept.items():
            assert tuple(r)[:2] + tuple(r)[3:] == given[i][:2] + given[i][3:]
            assert r.lang == (given[i][2] or "de")
        docs = out
    stored = pipeline.run(spark, scratch)
    assert {r.doc_id for r in stored.collect()} <= set(left)


def test_stages_take_an_empty_table(spark, scratch):
    _tables(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, scratch).count() == 0
