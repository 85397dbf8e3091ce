"""Quality rules for documents: plain counts, then a verdict on each line."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.line_crf import LineCrf, train

WORD = re.compile("[^\x20\x09-\x0d]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
MIN_WORDS = 50
# Labelled documents that the line model is fitted on.  They are read in stretches
# of so many lines, two a document on average at most: this bounds what training collects.
TRAIN_DOCUMENTS = 2_000
TRAIN_LINES = 60
# Stretches that are joined to one sequence, so that content and boilerplate take turns.
CHAINED = 3
# Share of words in content lines from which a document is kept.
CONTENT_SHARE = 0.5
FEATURES = 11


def repeated_words(words: list[str]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    often = {w for w, n in Counter(windows).items() if n > 1}
    inside, last = 0, -1
    for at, window in enumerate(windows):
        if window in often:
            inside += at + 2 - max(last, at - 1)
            last = at + 2
    return inside


def read_lines(text: str) -> tuple[dict[str, int], np.ndarray, list[int]]:
    """Counts of one text, the features of its lines with words, and their word counts."""
    words, rows, sizes, seen = [], [], [], set()
    symbols = dup_lines = 0
    for line in text.split("\n"):
        own = WORD.findall(line)
        found = len(SYMBOL.findall(line))
        symbols += found
        if not own:
            continue
        again = line in seen
        seen.add(line)
        dup_lines += again
        words += own
        n = len(own)
        sizes.append(n)
        rows.append((1.0, line.isupper(), min(1.0, found / n), min(1.0, line.count("!!") / n),
                     1 - len(set(own)) / n, again, n < 4, min(1.0, n / 100),
                     line.rstrip()[-1] in ".!?", min(2.0, len(line) / n / 10)))
    n_words, repeats = len(words), repeated_words(words)
    counts = {"n_words": n_words, "word_chars": sum(map(len, words)), "n_symbols": symbols,
              "n_dup_lines": dup_lines, "n_repeat_words": repeats}
    features = np.empty((len(rows), FEATURES))
    if rows:
        features[:, :-1] = rows
        features[:, -1] = repeats / n_words
    return counts, features, sizes


def train_line_model(docs: DataFrame, labels: DataFrame, documents: int = TRAIN_DOCUMENTS) -> LineCrf:
    """Fit the line model on ``documents`` labelled documents, drawn by a hash of their id.

    Every line of a good document (``quality`` 1) counts as content, every line
    of a bad one as boilerplate.  Stretches of several documents are chained, or
    the model would learn that a text never changes between the two.  Tasks read
    the texts; only line features of the bounded sample reach the driver.  Long
    documents are fitted in stretches; should there be too many, the last ones of
    the longest documents go first.  Without labelled lines the model is blank
    and takes every line for content.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [(q, read_lines(t)[1]) for q, t in zip(b["quality"], b["text"])]
            yield pd.DataFrame([(q, at, x[at:at + TRAIN_LINES].ravel().tolist())
                                for q, x in found for at in range(0, len(x), TRAIN_LINES)],
                               columns=["quality", "at", "features"])

    sample = (labels.where("quality is not null and doc_id is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents))
    rows = (docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .mapInPandas(read, "quality int, at int, features array<double>")
            .orderBy("at", F.xxhash64("features"), "quality").limit(2 * documents).collect())
    read_rows = [(x := np.reshape(r["features"], (-1, FEATURES)), np.full(len(x), r["quality"])) for r in rows]
    if not read_rows:
        return LineCrf(np.zeros(FEATURES), np.zeros((2, 2)))
    chains = [read_rows[at:at + CHAINED] for at in range(0, len(read_rows), CHAINED)]
    return train([tuple(np.concatenate(part) for part in zip(*chain)) for chain in chains])


def judge_documents(docs: DataFrame, model: LineCrf, content_share: float = CONTENT_SHARE) -> DataFrame:
    """``docs`` with counts over the whole text and the verdict ``kept``.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or more than half of
    them in repeated three-word windows), ``content_share`` (words in lines
    that the model calls content) and ``kept``.  Columns of these names are
    replaced.  A null or empty text has no words and is not kept.
    """
    added = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long",
             "n_repeat_words": "long", "base_failed": "boolean", "content_share": "double",
             "kept": "boolean"}

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for column in texts:
            rows = []
            for text in column:
                counts, features, sizes = read_lines(text or "")
                n, repeats = counts["n_words"], counts["n_repeat_words"]
                failed = n < MIN_WORDS or 100 * repeats > 50 * n
                share = float(np.dot(model.decode(features), sizes)) / n if n else 0.0
                rows.append((*counts.values(), failed, share, not failed and share >= content_share))
            yield pd.DataFrame(rows, columns=list(added))

    # Only texts go to Python, and only verdicts come back.
    verdict = F.pandas_udf(judge, ", ".join(f"{k} {v}" for k, v in added.items()))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    return docs.withColumn("_verdict", verdict("text")).select(*others, "_verdict.*")
