"""Hard negatives for contrastive training, found by reading vectors dimension by dimension.

For an anchor the largest components of its vector settle most of every inner
product.  A task therefore keeps its vectors as columns and reads them in the
order of the anchor's descending magnitudes.  What the unread dimensions can
still add or take away is known from their smallest and largest values, so each
candidate's score has bounds that close in; candidates whose bounds miss the
wanted scores leave, and the scores of the rest become exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.llm.storage import save

# Vectors that one task searches, and anchors that it answers: its memory.
STRIPE_ROWS = 4_096
STRIPE_ANCHORS = 8_192
# Dimensions read between two looks at the bounds.
STEP = 8


class Columns:
    """The vectors of one stripe, stored by dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], labels[order]
        self.columns = np.ascontiguousarray(vectors[order].T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int, int]] | None,
             k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and exact scores of all ``allowed`` rows that may be wanted.

        Without ``windows`` these are the ``k`` highest scores and their ties.
        With them, they are the scores inside any window of 100ths: ``low <=
        100 * score <= high``.
        """
        order = np.argsort(-np.abs(anchor), kind="stable")
        most = np.maximum(anchor * self.low, anchor * self.high)[order]
        least = np.minimum(anchor * self.low, anchor * self.high)[order]
        # What the dimensions from each place on can add in all.
        gain = np.append(np.cumsum(most[::-1])[::-1], 0)
        loss = np.append(np.cumsum(least[::-1])[::-1], 0)
        rows = np.flatnonzero(allowed)
        score = np.zeros(len(rows), np.int64)
        for at in range(0, len(order), STEP):
            if not len(rows):
                break
            read = order[at:at + STEP]
            part = self.columns[read] if len(rows) == len(self.ids) else self.columns[np.ix_(read, rows)]
            score = score + anchor[read] @ part
            end = min(at + STEP, len(order))
            low, high = score + loss[end], score + gain[end]
            if windows is None:
                if len(rows) <= k:
                    continue
                keep = high >= np.partition(low, len(low) - k)[len(low) - k]
            else:
                keep = np.zeros(len(rows), bool)
                for floor, ceiling in windows:
                    keep |= (100 * high >= floor) & (100 * low <= ceiling)
            rows, score = rows[keep], score[keep]
        return rows, score


def labelled_vectors(df: DataFrame, id_col: str, vector: str, label: str, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``v``, each component x as floor(scale * x), exact repeats once.

    Rows with a null id or label, a null vector, or a null or non-finite
    component are left out.
    """
    x = F.col(vector).cast("array<double>")
    odd = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (df.where(x.isNotNull() & F.col(id_col).isNotNull() & F.col(label).isNotNull() & ~F.coalesce(odd, F.lit(True)))
            .select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                    F.transform(x, lambda c: F.floor(c * scale)).alias("v")).distinct())


def _meet(vectors: DataFrame, anchors: DataFrame, answer: Callable, schema: str) -> DataFrame:
    """Let every anchor meet every stripe of vectors of its length, a bounded number of each in a task."""
    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right) and key[2]:
            stripe = Columns(left["id"].to_numpy(np.int64), left["label"].to_numpy(np.int64),
                             np.stack(left["v"]).astype(np.int64))
            for row in right.itertuples(index=False):
                found += answer(stripe, row, np.asarray(row.v, np.int64))
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")]).astype("int64")

    stripes = max(1, -(-vectors.count() // STRIPE_ROWS))
    blocks = max(1, -(-anchors.count() // STRIPE_ANCHORS))
    stripe, block = (F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int") for n in (stripes, blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["stripe", "block", "width"]
    left = vectors.select("*", stripe.alias("stripe"), every(blocks).alias("block"), F.size("v").alias("width"))
    right = anchors.select("*", every(stripes).alias("stripe"), block.alias("block"), F.size("v").alias("width"))
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(search, schema)


def _best(rows: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int]]:
    keep = np.lexsort((ids[rows], -score))[:k]
    return list(zip(ids[rows[keep]].tolist(), score[keep].tolist()))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """For each anchor and positive, the highest-scoring vectors of other labels that come close.

    Both tables hold ``id``, ``label`` and ``v`` (integers), as ``labelled_vectors``
    gives them.  A score is the inner product with the anchor; ties go to the
    smaller id.  The positives are the anchor's best ``positives`` other vectors
    of its label.  A negative has another label and scores at least
    ``least_percent`` of the positive's score and at most that score.  Returns
    ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``; pairs without such a negative give no row.

    An anchor never meets rows with its own id.  Where an anchor's id repeats,
    its row with the smallest vector asks; as candidates, all rows count.
    Vectors of another length than the anchor's don't count.  Empty tables give
    an empty result.
    """
    vectors = save(vectors, "vectors")
    anchors = save(anchors.groupBy("id").agg(F.min(F.struct("v", "label")).alias("own"))
                   .select("id", "own.label", "own.v"), "anchors")

    def nearest(stripe: Columns, row, v: np.ndarray) -> list[tuple]:
        allowed = (stripe.labels == row.label) & (stripe.ids != row.id)
        rows, score = stripe.scan(v, allowed, None, positives)
        return [(row.id, i, s) for i, s in _best(rows, score, stripe.ids, positives)]

    def close(stripe: Columns, row, v: np.ndarray) -> list[tuple]:
        allowed = (stripe.labels != row.label) & (stripe.ids != row.id)
        wanted = [(least_percent * p["score"], 100 * p["score"]) for p in row.positives]
        rows, score = stripe.scan(v, allowed, wanted, negatives)
        found = []
        for p, (low, high) in zip(row.positives, wanted):
            inside = (100 * score >= low) & (100 * score <= high)
            found += [(row.id, p["place"], p["positive"], p["score"], i, s)
                      for i, s in _best(rows[inside], score[inside], stripe.ids, negatives)]
        return found

    def first(df: DataFrame, group: list[str], item: str, score: str, k: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc(score), item))
        return df.withColumn("rank", rank).where(F.col("rank") <= k)

    near = first(_meet(vectors, anchors, nearest, "anchor long, positive long, score long"),
                 ["anchor"], "positive", "score", positives)
    chosen = near.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list(F.struct(F.col("rank").cast("long").alias("place"), "positive", "score")).alias("positives"))
    asked = save(anchors.join(chosen, "id"), "anchors-with-positives")
    found = _meet(vectors, asked, close, "anchor long, place long, positive long, positive_score long, negative long, score long")
    return first(found, ["anchor", "place"], "negative", "score", negatives).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("negative").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
