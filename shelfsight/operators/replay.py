"""Stock as it would have been if deliveries had followed the reorder rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfsight.operators.ledger import stock_ledger
from shelfsight.schema import DATE_COL, SERIES_KEYS

COVER_DAYS = 2
# An order comes on every fourth row that is low on stock: a chance of 25% per low day.
LOW_ROWS = 4


def delivery_size(base: Column) -> Column:
    """Units of one delivery for a daily demand of ``base``."""
    return F.floor(10 * base) + F.floor(5 * base)


def delivery_dates(days: Column, opening: Column, base: Column) -> Column:
    """The dates in ``days``, an ordered array of (date, demand), on which an order arrives.

    Whether a row is low depends on the orders before it, so the rule is followed
    row by row; the state is the stock, the low rows since the last order and the
    few dates found.
    """
    start = F.struct(opening.cast("bigint").alias("stock"), F.lit(0).alias("low"),
                     F.array().cast("array<date>").alias("dates"))

    def step(state: Column, day: Column) -> Column:
        low = state["low"] + (state["stock"] < COVER_DAYS * base).cast("int")
        arrives = low == LOW_ROWS
        received = F.when(arrives, delivery_size(base)).otherwise(F.lit(0).cast("bigint"))
        return F.struct(
            F.greatest(F.lit(0).cast("bigint"), state["stock"] + received - day["demand"]).alias("stock"),
            F.when(arrives, 0).otherwise(low).alias("low"),
            F.when(arrives, F.array_append(state["dates"], day[DATE_COL])).otherwise(state["dates"]).alias("dates"))

    return F.aggregate(days, start, step, lambda state: state["dates"])


def replay_reorder_rule(rows: DataFrame, keys=SERIES_KEYS) -> DataFrame:
    """The stock ledger of ``rows`` (keys, date, demand) with deliveries by the reorder rule.

    ``opening`` and ``base_demand`` are the same on all rows of a series.  Stock
    below two days of base demand makes a row low; the fourth low row brings a
    delivery before its sales.  Adds ``delivered`` (whether one came) and
    ``receipts`` to the columns of ``stock_ledger``.  Null demand counts as 0.
    A series is gathered in one row, whose length the calendar bounds.
    """
    keys = list(keys)
    day = F.struct(F.col(DATE_COL), F.coalesce("demand", F.lit(0)).cast("bigint").alias("demand"))
    series = rows.groupBy(*keys).agg(F.first("opening").alias("opening"), F.first("base_demand").alias("base_demand"),
                                     F.array_sort(F.collect_list(day)).alias("days"))
    planned = series.withColumn("dates", delivery_dates(F.col("days"), F.col("opening"), F.col("base_demand")))
    days = planned.select(*keys, "opening", "base_demand", "dates", F.inline("days")) \
        .withColumn("delivered", F.array_contains("dates", F.col(DATE_COL))).drop("dates")
    receipts = F.when(F.col("delivered"), delivery_size(F.col("base_demand"))).otherwise(0)
    return stock_ledger(days.withColumn("receipts", receipts), keys=keys)
