"""Groups of documents whose 64-bit fingerprints differ in a few bits only.

Fingerprints within a radius of r bits agree on at least one of r + 1 parts, so
only those that share a part are compared.  A part shared by too many is cut
again: its members agree on one of r + 1 parts of the remaining bits.  As the
remaining bits get fewer, every bucket ends up small, however alike the texts.

Within a block, fingerprints are stored as bit planes, one row of bits for each
of the 64 places.  One exclusive-or compares a fingerprint with the whole block
at a place, and carry-save counters add up the differences of all pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.hot_keys import join_copies
from shelfsight.llm.similar_documents import components
from shelfsight.llm.storage import save
from shelfsight.operators.joins import attach

BITS = 64
RADIUS = 3
SHINGLE_WORDS = 3
SEED = 42
# Most fingerprints of one bucket, and of one block that is compared.
BLOCK = 1_024
# Shingles whose hashes are held at once.
HASHES = 1 << 16
# Planes between two looks at whether a fingerprint can still have a partner.
PLANES_A_STEP = 8
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint: each bit as in most hashes of the text's shingles.

    Shingles are ``width`` words, A-Z lower-cased and joined by a space, repeats
    included.  A shorter text is one shingle; without words the result is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words) + b" "
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.concatenate(([0], np.cumsum(sizes + 1)))
    begins, ends = starts[:len(words) - width + 1], starts[width:] - 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(begins), HASHES):
        spans = zip(begins[at:at + HASHES].tolist(), ends[at:at + HASHES].tolist())
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
        ones += np.add.reduce(bits, axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(begins)).tobytes(), "big", signed=True)


def close_pairs(prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Places i < j of all ``prints`` (uint64) that differ in at most ``radius`` bits."""
    n = len(prints)
    width = -(-n // BITS) * BITS
    bits = np.unpackbits(prints.astype("<u8").view(np.uint8).reshape(n, 8), axis=1, bitorder="little")

    def planes(rows: np.ndarray) -> np.ndarray:
        padded = np.pad(rows, ((0, 0), (0, width - rows.shape[1])), constant_values=1)
        return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view("<u8")

    vertical = planes(bits.T)
    anchors = np.arange(n)
    flips = np.where(bits == 1, ALL, np.uint64(0))
    # Pairs are counted once: those not above the diagonal are out from the start.
    out = planes(anchors[None, :] <= anchors[:, None])
    # Counters start where the first difference beyond the radius overflows them.
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    counters = [np.full_like(out, ALL if start >> d & 1 else 0) for d in range(digits)]
    for place in range(BITS):
        carry = vertical[place] ^ flips[:, place, None]
        for d, counter in enumerate(counters):
            counters[d], carry = counter ^ carry, counter & carry
        out |= carry
        if place % PLANES_A_STEP == PLANES_A_STEP - 1:
            alive = (out != ALL).any(axis=1)
            if not alive.all():
                anchors, flips, out = anchors[alive], flips[alive], out[alive]
                counters = [c[alive] for c in counters]
            if not len(anchors):
                break
    rows, partners = np.nonzero(np.unpackbits(~out.view(np.uint8), axis=1, bitorder="little"))
    return anchors[rows], partners


def smallest_reachable(n: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest one that the pairs (i, j) lead to."""
    label = np.arange(n)
    while len(i):
        low, after = np.minimum(label[i], label[j]), label.copy()
        np.minimum.at(after, i, low)
        np.minimum.at(after, j, low)
        after = after[after]
        if (after == label).all():
            break
        label = after
    return label


@lru_cache(maxsize=4_096)
def finer_masks(mask: int, parts: int) -> list[int]:
    """``mask`` with each of ``parts`` shares of the bits that it leaves free (signed)."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [int(np.uint64((mask | sum(1 << b for b in free[p::parts])) % (1 << BITS)).astype(np.int64))
            for p in range(parts)]


def _buckets(prints: DataFrame, radius: int, block: int) -> Iterator[DataFrame]:
    """Rows (mask, value, fingerprint): fingerprints with the same bits under ``mask``.

    Every close pair meets in some bucket, and no bucket exceeds ``block``.
    """
    def cut(masks: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for m in masks:
            yield pd.Series([finer_masks(int(x), radius + 1) for x in m], dtype=object)

    rows = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    while True:
        finer = F.explode(F.pandas_udf(cut, "array<long>")("mask")).alias("mask")
        dealt = save(rows.select("fingerprint", finer).distinct().select(
            "mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("value"), "fingerprint"), "buckets")
        large = save(dealt.groupBy("mask", "value").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") > block).select("mask", "value"), "large-buckets")
        count = large.count()
        if not count:
            yield dealt
            return
        yield attach(dealt, large, ["mask", "value"], "left_anti", rows=count)
        rows = attach(dealt, large, ["mask", "value"], "left_semi", rows=count).select("fingerprint", "mask")


def close_fingerprints(prints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that connect all of ``prints`` (distinct ``fingerprint``) within the radius.

    A block gives one link for each fingerprint at most, to the smallest place
    it is connected with there, not one for each close pair.
    """
    def linked(rows: np.ndarray, starts: np.ndarray, end: int) -> Iterator[pd.DataFrame]:
        begin, edges = 0, np.append(starts[starts < end], end)
        while begin < end:
            stop = int(edges[np.searchsorted(edges, begin + block, "right") - 1])
            own = rows[begin:stop]
            label = smallest_reachable(len(own), *close_pairs(own.view(np.uint64), radius))
            differ = own[label] != own
            yield pd.DataFrame({"a": own[label][differ], "b": own[differ]})
            begin = stop

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.empty((0, 3), np.int64)
        for b in batches:
            rows = np.concatenate([held, b.to_numpy(np.int64)])
            if not len(rows):
                continue
            new = np.any(rows[1:, :2] != rows[:-1, :2], axis=1)
            starts = np.concatenate(([0], np.flatnonzero(new) + 1))
            # The last bucket may go on in the next batch.
            yield from linked(rows[:, 2].copy(), starts, int(starts[-1]))
            held = rows[starts[-1]:]
        yield from linked(held[:, 2].copy(), np.zeros(1, int), len(held))

    found = None
    for rows in _buckets(prints, radius, block):
        links = (rows.repartition("mask", "value").sortWithinPartitions("mask", "value")
                 .mapInPandas(compare, "a long, b long"))
        found = links if found is None else found.unionByName(links)
    return save(found, "links")


def fingerprint_groups(docs: DataFrame, radius: int = RADIUS, width: int = SHINGLE_WORDS,
                       block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest doc_id reachable by links, the row's own
    included.  Null and empty texts have fingerprint 0 and link like any other.
    Every row counts, also where a doc_id repeats; a row without one has no id
    to offer and gets that of its group, null if there is none.
    """
    def read(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series([fingerprint(x, width) for x in t], dtype="int64")

    rows = save(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                            F.pandas_udf(read, "long")("text").alias("fingerprint")), "fingerprints")
    prints = save(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies")),
                  "distinct-fingerprints")
    groups = components(prints.select(F.col("fingerprint").alias("id")), close_fingerprints(prints, radius, block))
    members = save(prints.join(groups.withColumnRenamed("id", "fingerprint"), "fingerprint"), "members")
    firsts = save(members.groupBy("comp").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("size")),
                  "groups")
    named = save(join_copies(members, firsts, "comp", "size").select("fingerprint", "component_id", "copies"), "named")
    return join_copies(rows, named, "fingerprint").select("doc_id", "fingerprint", "component_id")
