"""Joins whose keys may be shared by a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key held by more than this share of the rows is hot, so fewer than its inverse are.
HOT_SHARE = 0.001


def join_copies(rows: DataFrame, entries: DataFrame, key: str, copies: str = "copies") -> DataFrame:
    """``rows`` with the entry of their ``key``; rows without an entry are left out.

    ``entries`` holds each key once and, in ``copies``, how many rows have it.
    Entries of hot keys are broadcast, at most a thousand of them.  The others
    are shuffled, where no key brings more than a thousandth of the rows to a
    task.  Both inputs are read twice, so they should be stored tables.
    """
    total = rows.count()
    hot = entries.where(F.col(copies) > HOT_SHARE * total).drop(copies)
    rest = entries.where(F.col(copies) <= HOT_SHARE * total).drop(copies)
    few = rows.join(F.broadcast(hot), key)
    many = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(rest, key)
    return few.unionByName(many)
