"""Panel quality checks: repeated keys, missing values, calendar gaps, stock flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.operators.series import series_window
from shelfsight.schema import DATE_COL, SERIES_KEYS


def repeated_keys(df: DataFrame, keys=(*SERIES_KEYS, DATE_COL)) -> DataFrame:
    """Keys carried by two or more rows, with ``copies`` and ``identical``.

    ``identical`` is true when all copies agree in every column, NULL equal to
    NULL: the smallest and largest copy (as whole rows) are then the same.
    Both are partial aggregates, so a key with very many copies is combined
    map-side before the shuffle.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(c) for c in rest])
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"),
                                    F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return (grouped.where(F.col("copies") >= 2)
            .select(*keys, "copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical")))


def stock_flow_breaks(panel: DataFrame, keys=SERIES_KEYS, date_col: str = DATE_COL) -> DataFrame:
    """Rows whose closing stock differs from previous stock + shipments - sales.

    Only rows after a series' first, with all four values present, are checked.
    ``gap_days`` is the calendar distance to the previous row (1 when adjacent).
    """
    w = series_window(keys, date_col)
    prev = panel.select(*keys, date_col, "shipments_received", "sales", "stock_on_hand",
                        F.lag("stock_on_hand").over(w).alias("prev_stock"),
                        F.lag(date_col).over(w).alias("_prev_date"))
    expected = F.col("prev_stock") + F.col("shipments_received") - F.col("sales")
    checked = prev.where(F.col("prev_stock").isNotNull() & F.col("shipments_received").isNotNull()
                         & F.col("sales").isNotNull() & F.col("stock_on_hand").isNotNull())
    return (checked.where(F.col("stock_on_hand") != expected)
            .select(*keys, date_col, "prev_stock", "shipments_received", "sales", "stock_on_hand",
                    (F.col("stock_on_hand") - expected).alias("discrepancy"),
                    F.datediff(F.col(date_col), F.col("_prev_date")).alias("gap_days")))


def stockout_episodes(panel: DataFrame, keys=SERIES_KEYS, date_col: str = DATE_COL,
                      stock_col: str = "stock_on_hand") -> DataFrame:
    """Maximal runs of adjacent series rows with stock <= 0 (NULL stock ends a run).

    Gaps-and-islands: a run starts on an out row whose previous row is not out;
    a running count of starts numbers the runs.  The final grouping is by
    series plus run number, which the series partitioning already satisfies,
    so it adds no shuffle.
    """
    keys = list(keys)
    w = series_window(keys, date_col)
    out = F.coalesce(F.col(stock_col) <= 0, F.lit(False))
    flagged = panel.select(*keys, date_col, out.alias("_out"))
    starts = flagged.withColumn(
        "_start", (F.col("_out") & ~F.coalesce(F.lag("_out").over(w), F.lit(False))).cast("int"))
    numbered = starts.withColumn("_run", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.where(F.col("_out"))
            .groupBy(*keys, "_run")
            .agg(F.min(date_col).alias("start_date"), F.max(date_col).alias("end_date"),
                 F.count(F.lit(1)).alias("rows"))
            .select(*keys, "start_date", "end_date", "rows"))


def panel_quality_report(raw: DataFrame, keys=SERIES_KEYS, date_col: str = DATE_COL) -> DataFrame:
    """Per store: repeats, series, date range, nulls, negative stock and calendar gaps.

    Three aggregation levels, each combined map-side: exact rows with their copy
    counts, then series, then stores.  Null and negative counts are over
    distinct rows; ``gap_days`` sums, over the store's series, the days between
    a series' first and last date that have no row.
    """
    keys = list(keys)
    store = keys[0]
    exact = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
    series = exact.groupBy(*keys).agg(
        F.sum("_copies").alias("input_rows"),
        F.countDistinct(date_col).alias("_dates"),
        F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
        F.count_if(F.col("sales").isNull()).alias("null_sales"),
        F.count_if(F.col("stock_on_hand").isNull()).alias("null_stock"),
        F.count_if(F.col("stock_on_hand") < 0).alias("negative_stock"))
    series = series.withColumn(
        "_gaps", F.datediff("last_date", "first_date") + 1 - F.col("_dates"))
    return series.groupBy(store).agg(
        F.sum("input_rows").cast("bigint").alias("input_rows"),
        (F.sum("input_rows") - F.sum("_dates")).cast("bigint").alias("repeated_rows"),
        F.count(F.lit(1)).alias("series"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("null_price").cast("bigint").alias("null_price"),
        F.sum("null_sales").cast("bigint").alias("null_sales"),
        F.sum("null_stock").cast("bigint").alias("null_stock"),
        F.sum("negative_stock").cast("bigint").alias("negative_stock"),
        F.sum("_gaps").cast("bigint").alias("gap_days"))
