"""Removal of passages that repeat across documents, by windows of three lines.

Copied passages often start and end in the middle of a line.  Long lines are
therefore wrapped first, at words that the text itself chooses: a passage wraps
the same way wherever it stands, so its inner lines are equal in all copies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.llm.shingles import chunks, hashed_words, mix, power_tables
from shelfsight.llm.storage import save

WINDOW_LINES = 3
# A line is wrapped before each word that, with the next one, has the lowest hash
# among this many words on either side.  A second step does the same between wraps
# that are far apart.  Wraps are five words apart at least and six or seven on average,
# so a passage of 50 words holds three whole lines, unless it repeats a few words only.
WRAP_WORDS, WRAP_STEPS = 4, 2
PLACE = ["doc", "version", "at"]


def _lowest(values: np.ndarray, reach: int) -> np.ndarray:
    """Where a value is lower than each of the ``reach`` values on either side."""
    n = len(values) - 2 * reach
    least = values[:n + reach + 1].copy()
    for k in range(1, reach):
        np.minimum(least, values[k:k + len(least)], out=least)
    middle = values[reach:reach + n]
    return np.pad((middle < least[:n]) & (middle < least[reach + 1:]), reach)


def wrapped_lines(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and hashes of the words of ``data``, and the first word of each line."""
    starts, words = hashed_words(data)
    n, reach = len(words), WRAP_WORDS
    row = np.cumsum(data == 10)[starts]
    wraps = np.zeros(n, bool)
    if n > 2 * reach + 1:
        pairs = mix(np.append(mix(words[:-1]) + words[1:], words[-1:]))
        # Only words whose surroundings lie in the same line can start a new one.
        free = np.zeros(n, bool)
        free[reach:n - reach - 1] = row[:n - 2 * reach - 1] == row[2 * reach + 1:]
        for _ in range(WRAP_STEPS):
            wraps |= _lowest(np.where(free, pairs, np.uint64(2 ** 64 - 1)), reach)
            before = np.append(0, np.cumsum(wraps))
            free[reach:n - reach] &= before[2 * reach + 1:] == before[:n - 2 * reach]
    wraps[:1] = True
    wraps[1:] |= row[1:] != row[:-1]
    return starts, words, np.flatnonzero(wraps)


def _windows(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Text number, first line and 128-bit hash (as two numbers) of each window."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    starts, words, begin = wrapped_lines(data)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts[begin], side="right")
    line, first, last = np.arange(len(begin)), np.searchsorted(text, text), np.searchsorted(text, text, side="right")
    whole = np.flatnonzero((line + width <= last) | (line == first))
    a, b = begin[whole], np.append(begin, len(words))[np.minimum(line + width, last)[whole]]
    power, inverse = power_tables(len(words) + 1)
    runs = []
    for values in (words, mix(words)):
        total = np.append(np.uint64(0), np.cumsum(values * power[:len(words)], dtype=np.uint64))
        runs.append(mix((total[b] - total[a]) * inverse[a]).view(np.int64))
    return text[whole], (line - first)[whole], *runs


def line_windows(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Each run of ``width`` wrapped lines of ``docs`` (doc, version, text).

    Returns ``doc``, ``version``, ``at`` (number of the first line) and the hash
    ``run_a``, ``run_b`` of the words.  White space and the case of A-Z don't
    count.  A text with fewer lines is one window.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            done = 0
            for texts in chunks(b["text"]):
                with np.errstate(over="ignore"):
                    text, at, run_a, run_b = _windows(texts, width)
                own = b.iloc[done + text]
                yield pd.DataFrame({"doc": own["doc"].to_numpy(), "version": own["version"].to_numpy(),
                                    "at": at.astype("int32"), "run_a": run_a, "run_b": run_b})
                done += len(texts)

    return docs.mapInPandas(read, "doc long, version int, at int, run_a long, run_b long")


def repeated_windows(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """Per ``doc`` and ``version``, ``covered``: first lines of windows that occur earlier.

    The first occurrence is the one with the smallest (doc, version, at).  Most
    windows are unique and go once their bare hashes have been counted.  Counts
    and first places come from aggregates with a map-side part and are joined
    back, so a window that is everywhere is never gathered.
    """
    windows = line_windows(docs, width)
    often = windows.groupBy("run_a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("run_a")
    found = save(windows.join(often, "run_a"), "repeated-windows")
    run = ["run_a", "run_b"]
    first = found.groupBy(*run).agg(F.min(F.struct(*PLACE)).alias("first"))
    later = found.join(first, run).where(F.struct(*PLACE) != F.col("first"))
    return later.groupBy("doc", "version").agg(F.collect_set("at").alias("covered"))


def cut_windows(text: str, covered: np.ndarray, width: int) -> tuple[str, int]:
    """``text`` without the lines of the ``covered`` windows, and the number of words cut."""
    data = np.frombuffer(text.encode(), np.uint8)
    with np.errstate(over="ignore"):
        starts, words, begin = wrapped_lines(data)
    stay = np.ones(len(begin) + width, bool)
    for k in range(width):
        stay[covered + k] = False
    stay = stay[:len(begin)]
    edges = np.append(starts[begin], len(data))
    kept = data[edges[0]:][np.repeat(stay, np.diff(edges))]
    return (data[:edges[0]].tobytes() + kept.tobytes()).decode(), int(np.diff(np.append(begin, len(words)))[~stay].sum())


def drop_repeated_lines(docs: DataFrame, width: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with each repeated passage kept only where it occurs first.

    Adds ``n_removed``, the words taken out of ``text``.  A copy of an earlier
    document ends up without words.  Null and empty texts stay as they are.
    Rows that repeat a doc_id with the same text are one document and get the
    same result; a null doc_id comes before all others.  A column ``n_removed``
    that ``docs`` already has is replaced.  An empty table gives an empty result.
    """
    @F.pandas_udf("text string, n_removed long")
    def cut(text: pd.Series, covered: pd.Series) -> pd.DataFrame:
        rows = [(t, 0) if c is None else cut_windows(t, np.asarray(c), width) for t, c in zip(text, covered)]
        return pd.DataFrame(rows, columns=["text", "n_removed"])

    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63))
    version = F.hash("text")
    repeated = repeated_windows(docs.where("text is not null")
                                .select(doc.alias("doc"), version.alias("version"), "text"), width)
    kept = [c for c in docs.columns if c != "n_removed"]
    own = docs.select(F.struct(*kept).alias("row"), doc.alias("doc"), version.alias("version"))
    return (own.join(repeated, ["doc", "version"], "left")
            .select("row", cut("row.text", "covered").alias("cut"))
            .select(*[F.col("cut.text" if c == "text" else f"row.`{c}`").alias(c) for c in kept], "cut.n_removed"))
