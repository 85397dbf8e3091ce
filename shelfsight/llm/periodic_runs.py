"""Stretches of text that repeat themselves over and over, found and collapsed.

A run with period q is the same text as itself shifted by q words, so it shows
as a pair of equal stretches q words apart that differ before and after: a
maximal pair.  All suffixes of the text are sorted; suffixes that share a
beginning form nested intervals, and joining these from the longest beginning
up meets every maximal pair once.  Each interval keeps its positions by the word
to their left, as only positions with different left words make a pair that
can't be extended.  Pairs that lie close enough for their overlap are the runs.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 24
MIN_REPEATS = 3
# Words whose suffixes are sorted in one go; longer texts go alone.
CHUNK_WORDS = 1 << 18
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]


def may_repeat(words: list[bytes], width: int) -> bool:
    """False only if no ``width`` consecutive words occur twice."""
    if len(words) <= width:
        return False
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(len(codes) - width + 1, np.uint64)
    for k in range(width):
        windows = windows * HASH_BASE + codes[k:k + len(windows)]
    windows.sort()
    return bool((windows[1:] == windows[:-1]).any())


def sorted_suffixes(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix starts in sorted order, and how many words each shares with the next.

    Ranks by the first 1, 2, 4, ... words are kept and tell the shared length
    afterwards: 4 bytes a word for each doubling, up to the longest repeat.  The
    last element of ``ids`` must be unique.
    """
    n, width = len(ids), 1
    ranks = [np.unique(ids, return_inverse=True)[1].astype(np.int32)]
    while ranks[-1].max() < n - 1:
        pair = ranks[-1].astype(np.int64) * (n + 1)
        pair[:-width] += ranks[-1][width:] + 1
        ranks.append(np.unique(pair, return_inverse=True)[1].astype(np.int32))
        width *= 2
    order = np.argsort(ranks.pop())
    shared = np.zeros(n, np.int64)
    a, b = order[:-1], order[1:]
    for level in range(len(ranks) - 1, -1, -1):
        left, right = a + shared[:-1], b + shared[:-1]
        inside = np.maximum(left, right) < n
        same = inside & (ranks[level][np.where(inside, left, 0)] == ranks[level][np.where(inside, right, 0)])
        shared[:-1] += same.astype(np.int64) << level
    return order, shared


class Interval:
    """Positions whose suffixes share a beginning, in order, and again by left word."""

    __slots__ = ("positions", "by_left")

    def __init__(self, position: int, left: int):
        self.positions = [position]
        self.by_left = {left: [position]}

    def others(self, low: int, high: int, left: int) -> Iterator[int]:
        """Positions from ``low`` to ``high`` with another word to their left."""
        begin, end = bisect_left(self.positions, low), bisect_right(self.positions, high)
        if end - begin <= len(self.by_left):
            for at in self.positions[begin:end]:
                own = self.by_left.get(left, ())
                place = bisect_left(own, at)
                if place == len(own) or own[place] != at:
                    yield at
            return
        for word, places in self.by_left.items():
            if word != left:
                yield from places[bisect_left(places, low):bisect_right(places, high)]

    def add(self, other: Interval) -> None:
        for word, places in other.by_left.items():
            own = self.by_left.setdefault(word, [])
            for at in places:
                insort(own, at)
                insort(self.positions, at)


def find_runs(ids: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> list[Run]:
    """``(start, length, period)`` of every run in ``ids``, by start, then period.

    A run has at least ``min_words`` words and ``min_repeats`` periods, no
    smaller period, and can't be extended.  The last id must be unique.
    """
    least = min_words - min_words // min_repeats
    order, shared = sorted_suffixes(ids)
    left = np.concatenate(([-1], ids[:-1])).tolist()
    periods: dict[tuple[int, int], int] = {}

    def join(a: Interval, b: Interval, overlap: int) -> Interval:
        if len(a.positions) < len(b.positions):
            a, b = b, a
        near, far = max(1, min_words - overlap), overlap // (min_repeats - 1)
        if near <= far:
            for word, places in b.by_left.items():
                for at in places:
                    for other in a.others(at - far, at + far, word):
                        period = abs(at - other)
                        if period >= near:
                            # Multiples of a period give the same stretch: the smallest counts.
                            stretch = min(at, other), max(at, other) + overlap
                            periods[stretch] = min(period, periods.get(stretch, period))
        a.add(b)
        return a

    growing: list[tuple[int, Interval]] = []
    for position, overlap in zip(order.tolist(), shared.tolist()):
        if overlap < least and not growing:
            continue
        node = Interval(position, left[position])
        while growing and growing[-1][0] >= overlap:
            size, older = growing.pop()
            node = join(older, node, size)
            if size == overlap:
                break
        if overlap >= least:
            growing.append((overlap, node))
    return sorted((start, end - start, period) for (start, end), period in periods.items())


def runs_of_texts(texts: list[list[bytes]], min_words: int, min_repeats: int) -> Iterator[list[Run]]:
    """The runs of each text, given as its words.  Texts are sorted together, but never compared."""
    ids, begins = [], []
    for words in texts:
        begins.append(len(ids))
        first = len(ids)
        known: dict[bytes, int] = {}
        ids += [first + known.setdefault(w, len(known)) for w in words]
        ids.append(first + len(known))
    found: list[list[Run]] = [[] for _ in texts]
    for start, length, period in find_runs(np.array(ids, np.int64), min_words, min_repeats):
        text = bisect_right(begins, start) - 1
        found[text].append((start - begins[text], length, period))
    return iter(found)


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that are not in a run, or in its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def periodic_runs(docs: DataFrame, text: str = "text", min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, replacing columns of these names.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of
    every stretch of words that repeats with a period, by start, then period.
    ``collapsed`` holds the words, joined by single spaces, with only the first
    period of each run.  Words are separated by ASCII white space.  A null text
    counts as empty: no runs, and an empty ``collapsed``.  Each row is treated
    by itself, so repeated rows give repeated results.  A worker holds one text
    and up to about 100 bytes for each of its words.
    """
    if min_words < min_repeats or min_repeats < 2:
        raise ValueError("a run needs two repeats or more, and a word for each")
    least = min_words - min_words // min_repeats

    def read(column: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for values in column:
            texts = [(t or "").encode().split() for t in values]
            runs: list[list[Run]] = [[] for _ in texts]
            with np.errstate(over="ignore"):
                open_ = [i for i, words in enumerate(texts) if may_repeat(words, least)]
            chunk, size = [], 0
            for n, i in enumerate(open_):
                chunk.append(i)
                size += len(texts[i])
                if n + 1 == len(open_) or size + len(texts[open_[n + 1]]) > CHUNK_WORDS:
                    for j, found in zip(chunk, runs_of_texts([texts[j] for j in chunk], min_words, min_repeats)):
                        runs[j] = found
                    chunk, size = [], 0
            yield pd.DataFrame({
                "start": [[r[0] for r in found] for found in runs],
                "length": [[r[1] for r in found] for found in runs],
                "period": [[r[2] for r in found] for found in runs],
                "collapsed": [b" ".join(without_repeats(words, found) if found else words).decode()
                              for words, found in zip(texts, runs)]})

    found = F.pandas_udf(read, "start array<long>, length array<long>, period array<long>, collapsed string")
    others = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return (docs.withColumn("_found", found(F.col(text))).select(
        *others, F.arrays_zip("_found.start", "_found.length", "_found.period").alias("runs"),
        F.col("_found.collapsed").alias("collapsed")))
