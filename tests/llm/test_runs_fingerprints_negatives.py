"""Periodic runs, fingerprint groups and hard negatives against plain readings of their rules."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest
import xxhash

from shelfsight.llm import jobs
from shelfsight.llm.hard_negatives import Columns, hard_negatives, labelled_vectors
from shelfsight.llm.periodic_runs import may_repeat, periodic_runs, runs_of_texts
from shelfsight.llm.simhash import close_pairs, fingerprint, fingerprint_groups

DOCS = "doc_id long, text string, runs string, component_id string"


def runs_by_shifting(words, min_words=24, min_repeats=3):
    """Compare the words with themselves, shifted by every period."""
    n, found = len(words), {}
    for q in range(1, n // min_repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(min_words, min_repeats * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def repeating_words(r: random.Random) -> list[bytes]:
    words = [r.choice("abcde"[:r.choice([1, 2, 2, 3, 5])]).encode() for _ in range(r.randint(0, 110))]
    if len(words) > 10:
        a, p = r.randrange(len(words)), r.randint(1, 12)
        for i in range(a + p, min(len(words), a + p * r.randint(2, 9) + r.randint(0, 5))):
            words[i] = words[i - p]
    return words


@pytest.mark.parametrize("min_words,min_repeats", [(24, 3), (6, 2), (8, 4)])
def test_runs_equal_those_found_by_shifting(min_words, min_repeats):
    r = random.Random(min_words)
    texts = [repeating_words(r) for _ in range(500)]
    expected = [runs_by_shifting(t, min_words, min_repeats) for t in texts]
    assert list(runs_of_texts(texts, min_words, min_repeats)) == expected
    assert sum(map(len, expected)) > 100
    with np.errstate(over="ignore"):
        assert all(may_repeat(t, min_words - min_words // min_repeats) for t, e in zip(texts, expected) if e)


def test_run_digests_of_odd_texts(spark):
    r = random.Random(4)
    texts = [None, "", " \n", "x " * 5_000, "a\x0bb\x0cc\xa0d\x1ce " * 30, "one two\tthree"]
    texts += [b" ".join(repeating_words(r)).decode() for _ in range(60)]
    rows = [(i, t, "kept apart", "x") for i, t in enumerate(texts)] + [(3, texts[3], None, None)]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    got = defaultdict(list)
    for row in jobs.run_digests(docs).collect():
        got[row.doc_id].append(tuple(row))
    assert len(got[3]) == 2 and got[3][0] == got[3][1]
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_shifting(words)
        dropped = {at for s, n, q in runs for at in range(s + q, s + n)}
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=(None,) * 3)
        assert got[i][0] == (i, len(runs), *best, None if best[0] is None else 1000 * best[1] // best[2],
                             sha("".join(f"{s},{n},{q}\n" for s, n, q in runs)),
                             sha(b" ".join(w for at, w in enumerate(words) if at not in dropped).decode()))
    kept = periodic_runs(docs)
    assert kept.columns == ["doc_id", "text", "component_id", "runs", "collapsed"]
    assert periodic_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, min_repeats=1)


def fingerprint_by_bits(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    k = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + k]), 42) for i in range(len(words) - k + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_bit_planes_find_all_close_pairs():
    r = np.random.default_rng(1)
    for n in (1, 2, 63, 64, 65, 200):
        prints = r.integers(0, 1 << 63, n, dtype=np.uint64)
        for _ in range(n // 2):
            near = int(prints[r.integers(n)])
            for bit in r.integers(0, 64, r.integers(0, 7)):
                near ^= 1 << int(bit)
            prints[r.integers(n)] = near
        for radius in (0, 1, 3, 5):
            i, j = close_pairs(prints, radius)
            expected = {(a, b) for a in range(n) for b in range(a + 1, n)
                        if (int(prints[a]) ^ int(prints[b])).bit_count() <= radius}
            assert set(zip(i.tolist(), j.tolist())) == expected


@pytest.mark.parametrize("block", [1_024, 24])
def test_fingerprint_groups(spark, block):
    """A small block forces buckets to be cut several times; the groups must not change."""
    r = random.Random(2)
    base = [" ".join(r.choices("red green blue one two three four".split(), k=r.randint(1, 12))) for _ in range(120)]
    long = " ".join(str(r.random()) for _ in range(400))
    texts = [None, "", "\t", "É é", "X", "x"] + base + [f"{long} end{i}" for i in range(40)] + [long] * 30
    ids = [None if i == 9 else 3 if i == 8 else i for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in zip(ids, texts)], DOCS).repartition(4)
    prints = [fingerprint_by_bits(t) for t in texts]
    assert [fingerprint(t) % (1 << 64) for t in texts] == prints
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            group[a] = min(group[b] for b in range(len(texts)) if (prints[a] ^ prints[b]).bit_count() <= 3)
        if all(group[a] == group[b] for a in range(len(texts)) for b in range(a)
               if (prints[a] ^ prints[b]).bit_count() <= 3):
            break
    first = {g: min((i for i, own in zip(ids, group) if own == g and i is not None), default=None) for g in set(group)}
    got = fingerprint_groups(docs, block=block).collect()
    key = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted(((x.doc_id, x.fingerprint % (1 << 64), x.component_id) for x in got), key=key) == \
        sorted(((i, p, first[g]) for i, p, g in zip(ids, prints, group)), key=key)
    assert fingerprint_groups(docs.limit(0)).count() == 0


def negatives_by_sorting(rows, anchors, k=5, percent=80):
    found = []
    for a, label, v in anchors:
        scored = sorted((-int(np.dot(v, w)), i, own) for i, own, w in rows if i != a and len(w) == len(v))
        for s, p, _ in [x for x in scored if x[2] == label][:k]:
            close = [(n, t) for t, n, own in scored if own != label and percent * -s <= -100 * t <= -100 * s]
            found += [(a, p, rank, n, -s, -t) for rank, (n, t) in enumerate(close[:k], 1)]
    return sorted(found)


def test_hard_negatives(spark):
    r = np.random.default_rng(3)
    rows = [(i, [float(x) for x in r.normal(size=12).round(1)], int(r.integers(4))) for i in range(300)]
    rows += [(i, rows[i - 300][1], 2) for i in range(300, 340)]
    odd = [(400, None, 1), (401, [1.0, None] * 6, 1), (402, [float("nan")] * 12, 1), (403, [float("inf")] * 12, 1),
           (404, rows[0][1], None), (None, rows[0][1], 1), (405, [], 1), (406, [0.0] * 12, 1), (407, [1.0], 1), rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(3)
    vectors = labelled_vectors(table, "vec_id", "embedding", "label")
    plain = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, v, label in rows + odd[6:9]]
    asked = [x for x in plain if x[0] % 20 == 0 or x[0] > 404]
    got = hard_negatives(vectors, vectors.where("id % 20 = 0 or id > 404"))
    assert sorted(tuple(x) for x in got.collect()) == negatives_by_sorting(plain, asked)
    assert hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0


def test_scan_drops_candidates_before_all_dimensions_are_read():
    r = np.random.default_rng(6)
    v = (r.normal(size=(500, 64)) * np.geomspace(100, 1, 64)).astype(np.int64)
    stripe = Columns(np.arange(500), np.zeros(500, int), v)
    rows, score = stripe.scan(v[0], np.arange(500) > 0, None, 5)
    assert set(np.argsort(-(v[1:] @ v[0]), kind="stable")[:5] + 1) <= set(rows.tolist()) and len(rows) < 20
    assert (score == v[rows] @ v[0]).all()
