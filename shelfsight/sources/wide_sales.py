"""Sales tables with one column per day, as public retail datasets lay them out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.functions.calendar import sunday_flag
from shelfsight.operators.joins import attach
from shelfsight.operators.replay import replay_reorder_rule
from shelfsight.schema import DATE_COL, PANEL_TYPES, SERIES_KEYS

OPENING_DAYS = 10


def daily_sales(wide: DataFrame, first_day: dt.date, prefix: str = "d_") -> DataFrame:
    """One row per series and day with known sales; column ``d_1`` is ``first_day``.

    The day columns may stand in any order but must be numbered without gaps.
    """
    count = sum(c.startswith(prefix) and c[len(prefix):].isdigit() for c in wide.columns)
    if not count:
        raise ValueError(f"no day columns named {prefix}1, {prefix}2, ...")
    days = F.array(*[F.col(f"{prefix}{i}").cast("bigint") for i in range(1, count + 1)])
    return (wide.select(*SERIES_KEYS, F.posexplode(days).alias("_day", "demand")).where("demand is not null")
            .select(*SERIES_KEYS, F.date_add(F.lit(first_day), F.col("_day")).alias(DATE_COL), "demand"))


def panel_from_wide_sales(wide: DataFrame, weekly_prices: DataFrame, first_day: dt.date) -> DataFrame:
    """A panel in the usual columns from ``wide`` sales and prices per ``week`` (its Monday).

    Such datasets have no stock counts, so stock is simulated: the sales are the
    demand, ten days of mean demand open the series, and deliveries follow the
    reorder rule.  Promotions are unknown, and Sundays count as holidays.
    """
    rows = daily_sales(wide, first_day)
    base = F.avg("demand").over(Window.partitionBy(*SERIES_KEYS))
    rows = rows.withColumn("base_demand", base).withColumn("opening", F.floor(OPENING_DAYS * F.col("base_demand")))
    stock = replay_reorder_rule(rows).withColumn("week", F.trunc(DATE_COL, "week").cast("date"))
    priced = attach(stock, weekly_prices.select(*SERIES_KEYS, "week", "price"), [*SERIES_KEYS, "week"])
    made = {"on_promotion": F.lit(None), "is_holiday": sunday_flag(DATE_COL), "shipments_received": F.col("receipts")}
    return priced.select(*[made.get(c, F.col(c)).cast(t).alias(c) for c, t in PANEL_TYPES.items()])
