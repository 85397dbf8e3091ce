"""Joins of a large table with a small, per-key table whose size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows; per-key tables
# here are a handful of numeric columns, so the cap keeps broadcasts to tens of MB.
BROADCAST_MAX_ROWS = 2_000_000


def key_count(df: DataFrame, keys: list[str]) -> int:
    """Number of distinct key values, read from the key columns alone.

    The scan prunes every other column and the distinct runs as a partial
    aggregate, so this is a cheap size probe for a per-key table.
    """
    return df.select(*keys).distinct().count()


def attach(big: DataFrame, small: DataFrame, on: list[str], how: str = "left",
           rows: int | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``small`` onto ``big`` by ``on``, broadcasting it only when it is small.

    ``rows`` is the measured row count of ``small`` (or an upper bound, such as
    ``key_count`` of its source); it is measured with ``count()`` when omitted.
    Under the cap the join is a broadcast hash join and ``big`` keeps its
    partitioning; over it both sides shuffle and adaptive execution splits
    skewed keys.  Keys match null-safely, so a shared upstream plan stays
    identical on both sides and Spark reuses its exchange.
    """
    if rows is None:
        rows = small.count()
    right = small.select(*[F.col(c).alias(f"_key_{c}") for c in on],
                         *[c for c in small.columns if c not in on])
    side = F.broadcast(right) if rows <= max_rows else right
    cond = [big[c].eqNullSafe(side[f"_key_{c}"]) for c in on]
    return big.join(side, on=cond, how=how).drop(*[f"_key_{c}" for c in on])
