"""Series- and store-level mean sales, attached to every panel row.

Both means use all dates, training and validation alike, so they carry
information from the validation period into training rows; the model keeps
them as the features it was designed with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.operators.joins import attach
from shelfsight.operators.series import clean_value
from shelfsight.schema import SENTINEL, SERIES_KEYS


def store_item_mean_column(df: DataFrame, keys=SERIES_KEYS, sales_col: str = "sales",
                           date_col: str = "date") -> Column:
    """The series' mean of non-null sales over all its rows, as a window column.

    It uses the series window with a whole-series frame, so it rides on the
    same shuffle and sort as the lag and rolling features.
    """
    w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    return F.avg(clean_value(df, sales_col)).over(w)


def store_item_means(df: DataFrame, keys=SERIES_KEYS, sales_col: str = "sales",
                     date_col: str = "date") -> DataFrame:
    """One row per series: ``rows`` (its dates) and ``store_item_mean``; ``df`` has no repeats.

    A series then has one row per date, so counting needs no memory for the dates seen.
    """
    return df.groupBy(*keys).agg(
        F.count(date_col).alias("rows"),
        F.coalesce(F.avg(clean_value(df, sales_col)), F.lit(float(SENTINEL))).alias("store_item_mean"))


def store_means(df: DataFrame, store_col: str = "store_id", sales_col: str = "sales") -> DataFrame:
    """One row per store: ``rows`` and the pooled ``store_mean_item`` (NULL if no sales)."""
    return df.groupBy(store_col).agg(F.count(F.lit(1)).alias("rows"),
                                     F.avg(clean_value(df, sales_col)).alias("store_mean_item"))


def add_group_means(df: DataFrame, keys=SERIES_KEYS, sales_col: str = "sales",
                    date_col: str = "date", store_rows: int | None = None,
                    sales: DataFrame | None = None) -> DataFrame:
    """Add ``store_item_mean`` and ``store_mean_item``; the sentinel if inputs are absent.

    The store mean is an aggregate joined back by store (broadcast when the
    store table is small) rather than a store-partitioned window, which would
    force every series window onto one task per store.  ``store_rows`` bounds
    the number of stores for the broadcast check; it is measured when omitted.
    ``sales`` holds the rows that store means are taken from, by default those of ``df``.
    """
    keys = list(keys)
    store_col = keys[0]
    if set(keys) | {sales_col} <= set(df.columns):
        out = df.withColumn("store_item_mean", store_item_mean_column(df, keys, sales_col, date_col))
    else:
        out = df.withColumn("store_item_mean", F.lit(float(SENTINEL)))
    if {store_col, sales_col} <= set(df.columns):
        means = store_means(df if sales is None else sales, store_col, sales_col).select(store_col, "store_mean_item")
        before = out.columns
        out = attach(out, means, [store_col], how="left", rows=store_rows).select(*before, "store_mean_item")
    else:
        out = out.withColumn("store_mean_item", F.lit(float(SENTINEL)))
    return out
