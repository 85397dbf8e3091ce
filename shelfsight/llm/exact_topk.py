"""Exact nearest neighbours by inner product, with Fagin's threshold algorithm."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Vectors that one task searches, and queries that it answers: its memory.
STRIPE_ROWS = 4_096
STRIPE_QUERIES = 8_192


class SortedLists:
    """The vectors of one stripe with a list per dimension, sorted by component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.rising, axis=0)

    def top(self, query_id: int, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) of the other vectors, ties to smaller ids.

        All lists are read in step, each from its best end for this query.  No
        unread vector can score more than the components at the current depth
        give together, so reading stops once the k-th result beats that bound.
        """
        n = len(self.ids)
        dims = np.flatnonzero(query)
        down = query[dims] > 0
        seen = self.ids == query_id
        best = np.empty(0, np.int64), np.empty(0, np.int64)
        depth, step = 0, 4 * k
        while depth < n:
            end = min(n, depth + step)
            at = np.where(down, n - 1 - np.arange(depth, end)[:, None], np.arange(depth, end)[:, None])
            fresh = np.zeros(n, bool)
            fresh[self.rising[at, dims]] = True
            rows = np.flatnonzero(fresh & ~seen)
            seen[rows] = True
            score = np.concatenate([best[0], self.vectors[rows] @ query])
            ids = np.concatenate([best[1], self.ids[rows]])
            keep = np.lexsort((ids, -score))[:k]
            best = score[keep], ids[keep]
            bound = int(self.values[at[-1], dims] @ query[dims])
            if len(keep) == k and best[0][-1] > bound or seen.all():
                break
            depth, step = end, 2 * step
        if not len(dims):  # every score is 0: the smallest ids win
            rows = np.flatnonzero(~seen)[:k]
            best = np.zeros(len(rows), np.int64), self.ids[rows]
        return list(zip(best[0].tolist(), best[1].tolist()))


def integer_vectors(df: DataFrame, id_col: str, vector: str, scale: int = 256) -> DataFrame:
    """``id`` and ``v``, each component x as floor(scale * x).

    Vectors that are null or hold a null or non-finite component are left out;
    where an id repeats, its smallest vector counts.
    """
    x = F.col(vector).cast("array<double>")
    odd = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return (df.where(x.isNotNull() & F.col(id_col).isNotNull() & ~F.coalesce(odd, F.lit(True)))
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(x, lambda c: F.floor(c * scale)).alias("v"))
            .groupBy("id").agg(F.min("v").alias("v")))


def exact_topk(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with every other vector.

    Both tables hold ``id`` and ``v`` (integers).  Returns ``query_id``,
    ``rank``, ``vec_id`` and ``score``; ties go to the smaller id, and a query
    with fewer than ``k`` candidates gets them all.  Vectors of another length
    than the query's don't count.  Empty tables give an empty result.

    Vectors and queries are cut into stripes of bounded size; each pair of
    stripes meets in one task, whose best results are then merged.
    """
    def search(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right) and key[2]:
            lists = SortedLists(left["id"].to_numpy(np.int64), np.stack(left["v"]).astype(np.int64))
            for query_id, v in zip(right["id"], right["v"]):
                found += [(query_id, i, s) for s, i in lists.top(query_id, np.asarray(v, np.int64), k)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    stripes = max(1, -(-vectors.count() // STRIPE_ROWS))
    blocks = max(1, -(-queries.count() // STRIPE_QUERIES))
    stripe, block = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (stripes, blocks))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.select("id", "v", stripe.alias("stripe"), every(blocks).alias("block"),
                          F.size("v").alias("length"))
    right = queries.select("id", "v", every(stripes).alias("stripe"), block.alias("block"),
                           F.size("v").alias("length"))
    keys = ["stripe", "block", "length"]
    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
