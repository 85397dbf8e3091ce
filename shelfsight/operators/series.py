"""Per-series window features: lags, rolling statistics, next-row values.

A series is the rows sharing the series key, in date order.  Offsets and
frames count rows, not calendar days, and calendar gaps are never filled.
All windows here share one partitioning (the series key) and one ordering,
so Spark plans a single shuffle and a single sort for all of them.  A series
is bounded by the calendar, so no window partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfsight.functions.numeric import finite_or_null
from shelfsight.schema import DATE_COL, DEFAULT_LAGS, DEFAULT_WINDOWS, SERIES_KEYS


def series_window(keys=SERIES_KEYS, date_col: str = DATE_COL) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(date_col)


def clean_value(df: DataFrame, col: str) -> Column:
    """The column with NaN and infinity read as missing, like NULL."""
    return finite_or_null(F.col(col), df.schema[col].dataType)


def lag_columns(df: DataFrame, target: str = "sales", lags=DEFAULT_LAGS, keys=SERIES_KEYS,
                date_col: str = DATE_COL) -> list[Column]:
    """``{target}_lag_{k}``: the value k rows earlier in the series, as a double."""
    w = series_window(keys, date_col)
    value = clean_value(df, target)
    return [F.lag(value, k).over(w).cast("double").alias(f"{target}_lag_{k}") for k in lags]


def rolling_features(df: DataFrame, target: str = "sales", windows=DEFAULT_WINDOWS,
                     keys=SERIES_KEYS, date_col: str = DATE_COL) -> DataFrame:
    """Append ``{target}_rmean_{n}`` and ``{target}_rstd_{n}`` over the n rows before each row.

    The current row is excluded, missing values are skipped and one value
    suffices for the mean.  The sample standard deviation is 0, never NULL,
    with fewer than two values in the frame.

    A sliding frame is summed anew for every row.  So a window twice as long as
    another one is put together from two of its frames: the one at the row and the
    one that ended where it begins.
    """
    w = series_window(keys, date_col)
    value = clean_value(df, target).cast("double")
    out, done = df, set()
    for n in sorted(set(windows)):
        if n % 2 == 0 and n // 2 in done:
            known, total, spread = _joined_frames(n // 2, w)
        else:
            frame = w.rowsBetween(-n, -1)
            known, total = F.count(value).over(frame), F.coalesce(F.sum(value).over(frame), F.lit(0.0))
            spread = F.coalesce(F.var_pop(value).over(frame), F.lit(0.0)) * known
        out = out.withColumns({f"_known_{n}": known, f"_total_{n}": total, f"_spread_{n}": spread})
        done.add(n)
    cols = []
    for n in windows:
        known = F.col(f"_known_{n}")
        cols.append(F.try_divide(F.col(f"_total_{n}"), known).alias(f"{target}_rmean_{n}"))
        cols.append(F.when(known > 1, F.sqrt(F.col(f"_spread_{n}") / (known - 1))).otherwise(0.0)
                    .alias(f"{target}_rstd_{n}"))
    return out.select(*df.columns, *cols)


def _joined_frames(half: int, w: WindowSpec) -> tuple[Column, Column, Column]:
    """Count, sum and summed squared deviations of twice ``half`` rows, from those of ``half`` rows."""
    names = [f"_{c}_{half}" for c in ("known", "total", "spread")]
    (known, total, spread), (known0, total0, spread0) = (
        [F.col(c) for c in names], [F.coalesce(F.lag(c, half).over(w), F.lit(0)) for c in names])
    apart = F.try_divide(total, known) - F.try_divide(total0, known0)
    between = F.coalesce(apart * apart * known * known0 / (known + known0), F.lit(0.0))
    return known + known0, total + total0, spread + spread0 + between


def lag_features(df: DataFrame, target: str = "sales", lags=DEFAULT_LAGS, keys=SERIES_KEYS,
                 date_col: str = DATE_COL) -> DataFrame:
    return df.select("*", *lag_columns(df, target, lags, keys, date_col))


def next_period(df: DataFrame, stock_col: str = "stock_on_hand", sales_col: str = "sales",
                keys=SERIES_KEYS, date_col: str = DATE_COL) -> DataFrame:
    """``next_stock`` and ``next_sales``: the next row's values, whatever the gap."""
    w = series_window(keys, date_col)
    return df.select("*", F.lead(stock_col).over(w).alias("next_stock"),
                     F.lead(sales_col).over(w).alias("next_sales"))


def is_last_row(keys=SERIES_KEYS, date_col: str = DATE_COL) -> Column:
    """True on each series' row with its latest date."""
    return F.lead(F.col(date_col)).over(series_window(keys, date_col)).isNull()
