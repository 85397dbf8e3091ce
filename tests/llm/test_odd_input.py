"""Clashing column names, repeated ids, very many sources and very long texts in corpus operators."""

from __future__ import annotations

from collections import Counter

import numpy as np

from shelfsight.llm import mixing, sharding, shingles

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_columns_that_clash_are_replaced(spark):
    rows = spark.createDataFrame([(i, "ab"[i % 2], f"t{i}", 1, 9.0, 7, 7, 7) for i in range(40)],
                                 "doc_id long, source string, text string, weight int, probability double, "
                                 "total int, shard int, slot int")
    mixed = mixing.mix_documents(rows, {"source": 1.0})
    assert sorted(mixed.columns) == sorted(rows.columns) and mixed.count() == 40
    assert {r.probability for r in mixed.collect()} == {1.0}
    placed = sharding.interleave(rows, "source", ["doc_id"], 4)
    assert placed.columns == [*rows.columns[:6], "shard", "slot"]
    assert Counter(r.shard for r in placed.collect()) == {0: 10, 1: 10, 2: 10, 3: 10}
    assert {r.total for r in placed.collect()} == {7}


def test_small_sources_spread_over_all_shards(spark):
    rows = [(i, "large") for i in range(2_000)] + [(i, f"site-{i}") for i in range(2_000, 4_000)]
    got = sharding.interleave(spark.createDataFrame(rows, "doc_id long, source string"), "source", ["doc_id"], 10)
    large = Counter(r.shard for r in got.collect() if r.source == "large")
    assert set(large) == set(range(10)) and max(large.values()) < 260 and min(large.values()) > 140


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = ("lorem ipsum\tdolor \n sit " * 40 + "x" * 300 + " amet " + "y" * 90).encode()
    data = np.frombuffer(text, np.uint8)
    with np.errstate(over="ignore"):
        whole = shingles.hashed_words(data)
        for size in (7, 50, 64, len(text) - 1):
            monkeypatch.setattr(shingles, "CHUNK_BYTES", size)
            for a, b in zip(whole, shingles.hashed_words(data)):
                assert a.dtype == b.dtype and (a == b).all()


def test_documents_that_share_an_id_are_judged_one_by_one(spark):
    import corpus_pipeline

    words = lambda a, n: " ".join(f"w{i}" for i in range(a, a + n))
    rows = [(1, words(0, 40), "en", "a", 1), (2, words(0, 40), "en", "a", 1), (2, words(100, 30), "en", "a", 1),
            (3, words(200, 30), "en", "a", 1), (3, words(200, 30), "en", "a", 1), (None, words(0, 40), "en", "a", 1)]
    kept = corpus_pipeline.near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    got = Counter((r.doc_id, r.text) for r in kept.collect())
    # One of the two equal texts stays; the text that only shares an id with a copy stays too.
    assert sum(n for (i, t), n in got.items() if i and t == words(0, 40)) == 1
    assert got[2, words(100, 30)] == got[3, words(200, 30)] == got[None, words(0, 40)] == 1
