"""Groups of documents whose shingle sets overlap, found as a sparse matrix product.

With documents as rows and n-grams as columns, the product of the incidence
matrix with its transpose counts shared n-grams.  Only entries that can reach
the wanted Jaccard similarity are worked out:

* documents with the same set are one row;
* two sets of similarity t share one of the first ``n - ceil(t * n) + 1``
  n-grams in any common order.  Putting frequent n-grams last keeps these
  columns short;
* where the first common n-gram stands in both orders bounds what can follow;
* the product is only needed up to connected components.  First each document
  is compared with one likely partner; then only pairs of different components
  are left, and a column inside one component gives none.

The remaining entries are counted exactly, block by block, from whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.shingles import SHINGLE_WORDS, mix, shingle_sets
from shelfsight.llm.storage import save
from shelfsight.operators.joins import attach

# Counters of n-gram frequency: the order of columns needs no exact counts.
COUNTERS, SLICES = 1 << 20, 64
# Columns of each document that propose its first partner.
PROBES = 8
# Documents compared with one partner in one block.
BLOCK_DOCUMENTS = 2_000


def _frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold an n-gram of each hash class, as one byte on a log scale.

    Every task counts its whole input; the sum has ``COUNTERS`` entries whatever
    the size of the corpus, and so may pass through the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(COUNTERS, np.int64)
        for b in batches:
            for grams in shingle_sets(b["text"], width):
                np.add.at(total, (grams % np.uint64(COUNTERS)).astype(np.int64), 1)
        parts = total.astype("<u4").reshape(SLICES, -1)
        yield pd.DataFrame({"slice": range(SLICES), "counts": [p.tobytes() for p in parts]})

    def add(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        total = reduce(np.add, (np.frombuffer(c, "<u4").astype(np.int64) for c in group["counts"]))
        return pd.DataFrame({"slice": [key[0]], "level": [np.round(8 * np.log2(total + 1)).astype(np.uint8).tobytes()]})

    rows = (docs.select("text").mapInPandas(count, "slice int, counts binary")
            .groupBy("slice").applyInPandas(add, "slice int, level binary").collect())
    found = {r["slice"]: np.frombuffer(r["level"], np.uint8) for r in rows}
    return np.concatenate([found.get(i, np.zeros(COUNTERS // SLICES, np.uint8)) for i in range(SLICES)])


def _rows(docs: DataFrame, levels: np.ndarray, percent: int, width: int) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, and its rarest n-grams."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for grams in shingle_sets(b["text"], width):
                n = len(grams)
                first = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((grams, levels[(grams % np.uint64(COUNTERS)).astype(np.int64)]))[:first]
                columns = (grams[order] >> np.uint64(20)).astype(np.uint32).view(np.int32)
                digest = grams.sum(dtype=np.uint64), mix(grams).sum(dtype=np.uint64)
                rows.append((n, *(int(np.int64(d)) for d in np.array(digest).view(np.int64)), columns))
            out = pd.DataFrame(rows, columns=["n", "digest_a", "digest_b", "columns"])
            yield pd.concat([b[["doc_id"]].reset_index(drop=True), out], axis=1)

    return docs.select("doc_id", "text").mapInPandas(
        read, "doc_id long, n long, digest_a long, digest_b long, columns array<int>")


def _overlapping(docs: DataFrame, pairs: DataFrame, percent: int, width: int) -> DataFrame:
    """The ``pairs`` (a, b) whose texts reach the similarity.

    Each block holds one document ``a`` and up to ``BLOCK_DOCUMENTS`` partners;
    a task keeps the set of ``a`` while the partners' texts stream past.
    """
    pairs = save(pairs, "pairs")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, base = None, None
        for b in batches:
            found = []
            for key, a, doc_id, grams in zip(zip(b["a"], b["block"]), b["a"], b["doc_id"],
                                             shingle_sets(b["text"], width)):
                if a == doc_id:
                    block, base = key, grams
                    continue
                if block != key:
                    raise ValueError(f"document {a} has no text")
                both = len(np.intersect1d(base, grams, assume_unique=True))
                if 100 * both >= percent * (len(base) + len(grams) - both):
                    found.append((a, doc_id))
            yield pd.DataFrame(found, columns=["a", "b"]).astype("int64")

    sizes = pairs.groupBy("a").agg(F.count(F.lit(1)).alias("size"))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("size") / BLOCK_DOCUMENTS)).cast("int")
    sizes = sizes.select("a", blocks.alias("blocks"))
    partners = (pairs.join(sizes, "a")
                .select(F.col("b").alias("doc_id"), "a", F.pmod(F.xxhash64("b"), F.col("blocks")).cast("int").alias("block")))
    bases = sizes.select(F.col("a").alias("doc_id"), "a",
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    wanted = save(partners.unionByName(bases), "blocks")
    texts = attach(docs.select("doc_id", "text"), wanted, ["doc_id"], "inner")
    return save(texts.repartition("a", "block")
                .sortWithinPartitions("a", "block", F.col("a") != F.col("doc_id"), "doc_id")
                .mapInPandas(compare, "a long, b long"), "links")


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``nodes`` (id) with ``comp``, the smallest id reachable by ``links`` (a, b).

    Each round every node takes the smallest label among its neighbours' labels
    and then its label's own label, so distances halve.  Rounds end when no
    label changes.
    """
    ends = save(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = save(ends.select(F.col("a").alias("id")).distinct().withColumn("comp", F.col("id")), "labels")
    while True:
        near = (ends.join(labels, ends["b"] == labels["id"]).groupBy("a").agg(F.min("comp").alias("near"))
                .withColumnRenamed("a", "id"))
        step = labels.join(near, "id").select("id", F.least("comp", "near").alias("to"), F.col("comp").alias("was"))
        # The old label hears of the new one too: whole components move at once.
        told = step.groupBy(F.col("was").alias("id")).agg(F.min("to").alias("told"))
        moved = step.join(told, "id", "left").select(
            "id", "was", F.least("to", F.coalesce("told", "to")).alias("to"))
        jump = moved.select(F.col("id").alias("to"), F.col("to").alias("next"))
        after = save(moved.join(jump, "to", "left").select(
            "id", F.coalesce("next", "to").alias("comp"), (F.coalesce("next", "to") != F.col("was")).alias("moved")),
            "labels")
        labels = after.select("id", "comp")
        if not after.where("moved").limit(1).count():
            break
    joined = nodes.select("id").join(labels, "id", "left")
    return save(joined.select("id", F.coalesce("comp", "id").alias("comp")), "components")


def _one_text_each(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) with one row for each of the ``repeated`` ids: its longest text."""
    size = -F.coalesce(F.length("text"), F.lit(-1))
    first = F.min(F.struct(size.alias("size"), F.xxhash64("text").alias("digest"), "text")).alias("first")
    chosen = save(attach(docs, repeated, ["doc_id"], "left_semi").groupBy("doc_id").agg(first)
                  .select("doc_id", "first.text"), "chosen-texts")
    return attach(docs, repeated, ["doc_id"], "left_anti").unionByName(chosen)


def similar_documents(docs: DataFrame, percent: int = 75, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Documents link when their sets of lower-cased ``width``-word shingles have
    a Jaccard similarity of at least ``percent`` / 100; ``component_id`` is the
    smallest doc_id reachable by links.  A null or empty text has no shingles
    and links with nothing.  Where a doc_id repeats, its row with the longest
    text (then the smallest digest) stands for it, and each of its rows gets the
    same result; rows without a doc_id are left out.  An empty table gives an empty result.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    repeated = save(docs.groupBy("doc_id").agg(F.count(F.lit(1)).cast("int").alias("times")).where("times > 1"),
                    "repeated-ids")
    if repeated.isEmpty():
        return _grouped(docs, percent, width)
    found = attach(_grouped(_one_text_each(docs, repeated.select("doc_id")), percent, width), repeated, ["doc_id"])
    again = F.explode(F.array_repeat(F.lit(0), F.coalesce("times", F.lit(1))))
    return found.select("doc_id", "n_shingles", "component_id", again.alias("copy")).drop("copy")


def _grouped(docs: DataFrame, percent: int, width: int) -> DataFrame:
    """The result of ``similar_documents`` for ``docs`` (doc_id, text) without repeated ids."""
    rows = save(_rows(docs, _frequencies(docs, width), percent, width), "incidence")
    same = ["n", "digest_a", "digest_b"]
    heads = save(rows.where("n > 0").groupBy(*same)
                 .agg(F.min("doc_id").alias("head"), F.first("columns").alias("columns")), "distinct-sets")
    own = heads.select(F.col("head").alias("id"), "n", "columns")

    single = own.select("id", F.col("id").alias("comp"))
    links = _overlapping(docs, _likely_partners(own), percent, width)
    comps = components(single, links)
    found = _overlapping(docs, _open_pairs(own, comps, percent), percent, width)
    comps = components(single, links.unionByName(found))

    grouped = heads.join(comps, heads["head"] == comps["id"]).select(*same, "comp")
    return (rows.select("doc_id", *same).join(grouped, same, "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("comp", "doc_id").alias("component_id")))


def _likely_partners(own: DataFrame) -> DataFrame:
    """For each document the one that comes first in most of a few of its columns."""
    mixed = F.transform("columns", lambda c: F.struct(F.hash(c).alias("at"), c.alias("column")))
    probes = (own.select("id", F.explode(F.slice(F.array_sort(mixed), 1, PROBES)).alias("probe"))
              .select("id", "probe.column"))
    # One row a column leaves each task, so a hot column shrinks before the shuffle.
    first = probes.groupBy("column").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a <> last")
    met = (probes.join(first, "column").where("id <> a")
           .groupBy("id", "a").agg(F.count(F.lit(1)).alias("times")))
    best = F.max(F.struct("times", (-F.col("a")).alias("partner"))).alias("best")
    return met.groupBy("id").agg(best).select((-F.col("best.partner")).alias("a"), F.col("id").alias("b"))


def _open_pairs(own: DataFrame, comps: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may still reach the similarity.

    The first column that two documents share, at places i and j of their
    orders, leaves at most min(n - i, m - j) common n-grams.  Pairs for which
    that is too few are discarded inside the join.
    """
    entries = own.join(comps, "id").select("id", "n", "comp", F.posexplode("columns").alias("at", "column"))
    mixed = entries.groupBy("column").agg(F.min("comp").alias("low"), F.max("comp").alias("high"))
    mixed = save(mixed.where("low <> high").select("column"), "columns")
    entries = attach(entries.withColumn("rest", F.col("n") - F.col("at")).drop("at"), mixed, ["column"], "inner")
    left = save(entries, "entries")
    right = left.select("column", F.col("id").alias("b"), F.col("n").alias("m"), F.col("comp").alias("other"),
                        F.col("rest").alias("rest_b"))
    enough = F.least("rest", "rest_b") * (100 + percent) >= (F.col("n") + F.col("m")) * percent
    return (left.join(right, (left["column"] == right["column"]) & (F.col("id") < F.col("b"))
                      & (F.col("comp") != F.col("other")) & enough)
            .select(F.col("id").alias("a"), "b").distinct())
