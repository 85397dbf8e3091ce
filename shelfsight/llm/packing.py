"""Documents packed into as few fixed-length token sequences as can be."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.storage import save
from shelfsight.llm.wordtokens import word_tokens

SEQUENCE_TOKENS = 2_048
# Pieces that one task packs together.
PARTITION_PIECES = 100_000
# Times that partitions with gaps exchange their documents.
EXCHANGES = 4


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """The token ids of each text and a closing id 0, cut only beyond ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of
    little-endian 32-bit ids).  A null text counts as empty: one piece of one id.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_tokens(tokenizer_path)
        try:
            for b in batches:
                rows = []
                for doc_id, text in zip(b["doc_id"], b["text"]):
                    ids = table.ids(text or "") + bytes(4)
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at:at + 4 * capacity]
                        rows.append((doc_id, piece, at // 4, len(own) // 4, zlib.crc32(own)))
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
                yield out.astype({"doc_id": "Int64"})
        finally:
            table.forget()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fewest_bins(count: np.ndarray) -> int:
    """A lower bound on the bins for ``count[n]`` pieces of each length n, by dual
    feasible functions.  The capacity is the last length.

    For each threshold t, pieces longer than capacity - t count as full bins
    and those shorter than t as nothing; no packing can beat the sum.
    """
    capacity = len(count) - 1
    weight = np.cumsum(count * np.arange(capacity + 1))
    number = np.cumsum(count)
    t = np.arange(capacity // 2 + 1)
    large = number[-1] - number[capacity - t]
    middle = weight[capacity - t] - np.where(t > 0, weight[t - 1], 0)
    return int((large + -(-middle // capacity)).max())


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece: longest first, each into the fullest bin that holds it."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, opened = 0, 0  # bit r of free: some bin has room for r
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        fitting = free >> need
        if fitting:
            left = need + (fitting & -fitting).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                free &= ~(1 << left)
        else:
            left, at, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = at, capacity - left
        if left > need:
            room[left - need].append(at)
            free |= 1 << (left - need)
    return bins, offsets


def _pack(pieces: DataFrame, capacity: int, turn: int, n: int) -> DataFrame:
    """Pack ``n`` pieces in partitions dealt by a hash that changes with ``turn``."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=False, ignore_index=True)
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        fill = np.bincount(bins, weights=lengths).astype("int64")
        gap = len(fill) - fewest_bins(np.bincount(lengths, minlength=capacity + 1))
        part = int(group["part"].iloc[0])
        return group.drop(columns="part").assign(
            sequence_id=(turn << 56) + (part << 28) + bins, offset=offsets, fill=fill[bins], gap=gap)

    parts = max(1, -(-n // PARTITION_PIECES))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(F.lit(turn), "doc_id", "piece", "ids_crc32"), F.lit(parts)))
    return dealt.groupBy("part").applyInPandas(
        pack, pieces.schema.simpleString()[7:-1].replace(":", " ") +
        ", sequence_id long, offset long, fill long, gap long")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` (from 0, without gaps).

    Each partition is packed by best-fit decreasing and its number of sequences
    compared with a lower bound.  Where they agree, no packing of these pieces
    is better.  The other partitions keep their full sequences and exchange the
    rest, dealt anew and packed again.  Once no partition has a gap, all take
    part.  This ends when all pieces together meet their bound or an exchange
    saves nothing.  Stored tables carry each step, so a lost executor costs no
    earlier step.
    """
    added = ("sequence_id", "offset", "fill", "gap")
    count = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # a row for each length at most
        count[length] = n
    done, settled, sequences = save(_pack(pieces, capacity, 0, int(count.sum())), "packing"), None, 0
    for turn in range(1, EXCHANGES + 1):
        now, gap = done.agg(F.count_distinct("sequence_id"), F.coalesce(F.max("gap"), F.lit(0))).first()
        if sequences + now <= fewest_bins(count):
            break
        firm = (F.col("fill") == capacity) | ((F.col("gap") == 0) if gap else F.lit(False))
        loose = done.where(~firm)
        n, before = loose.agg(F.count(F.lit(1)), F.count_distinct("sequence_id")).first()
        if not n:
            break
        again = save(_pack(loose.drop(*added), capacity, turn, n), "packing")
        if again.agg(F.count_distinct("sequence_id")).first()[0] >= before:
            break
        firm_rows = done.where(firm)
        settled = firm_rows if settled is None else settled.unionByName(firm_rows)
        sequences += now - before
        done = again
    packed = done if settled is None else settled.unionByName(done)
    return packed.drop("fill", "gap")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place in a sequence of ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.  Rows that repeat a doc_id are packed each;
    an empty table gives an empty result; other columns are ignored.
    """
    return pack_pieces(save(token_pieces(docs, tokenizer_path, capacity), "pieces"), capacity)
