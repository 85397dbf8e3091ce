"""Stock-out labels over a label horizon, as coded and as documented.

The coded label shifts stock one row ahead and takes a trailing minimum of
that next-row stock over ``horizon`` rows.  Row ``t`` therefore sees the stock
of rows ``max(1, t-H+2) .. t+1`` (row 0's stock is never seen), and a row whose
minimum is at most the next row's sales (0 when missing) is a stock-out.  The
documented ("forward") label takes the minimum over rows ``t+1 .. t+H``
instead.  Both keep every row and are never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.operators.panel import require_columns
from shelfsight.operators.series import clean_value, series_window
from shelfsight.schema import DATE_COL, DEFAULT_HORIZON, SERIES_KEYS

CODED = "coded"
FORWARD = "forward"


def _check(df: DataFrame, keys, stock_col: str, sales_col: str, date_col: str) -> None:
    require_columns(df, [*keys, stock_col, sales_col, date_col], "labelling stock-outs")


def with_next_values(df: DataFrame, keys=SERIES_KEYS, stock_col: str = "stock_on_hand",
                     sales_col: str = "sales", date_col: str = DATE_COL) -> DataFrame:
    """Add ``_next_stock`` and ``_next_sales`` (the next row's values)."""
    w = series_window(keys, date_col)
    return df.select("*", F.lead(clean_value(df, stock_col)).over(w).alias("_next_stock"),
                     F.lead(clean_value(df, sales_col)).over(w).alias("_next_sales"))


def trailing_min_next_stock(horizon: int, keys=SERIES_KEYS, date_col: str = DATE_COL) -> Column:
    """Minimum of ``_next_stock`` over the trailing ``horizon`` rows, current included."""
    w = series_window(keys, date_col)
    return F.min("_next_stock").over(w.rowsBetween(-(horizon - 1), 0))


def forward_min_stock(df: DataFrame, horizon: int, keys=SERIES_KEYS,
                      stock_col: str = "stock_on_hand", date_col: str = DATE_COL) -> Column:
    """Minimum stock over the next ``horizon`` rows, current excluded."""
    w = series_window(keys, date_col)
    return F.min(clean_value(df, stock_col)).over(w.rowsBetween(1, horizon))


def decide(min_stock: Column) -> Column:
    """1 when the minimum stock exists and cannot cover the next row's sales, else 0."""
    demand = F.coalesce(F.col("_next_sales"), F.lit(0))
    # A missing minimum compares as NULL, so 0; named once, its window is computed once.
    return F.when(min_stock <= demand, 1).otherwise(0).cast("int")


def rolling_min_stock(df: DataFrame, horizon: int = DEFAULT_HORIZON, keys=SERIES_KEYS,
                      stock_col: str = "stock_on_hand", date_col: str = DATE_COL) -> DataFrame:
    """Add ``future_stock_min``, the quantity the coded label compares with demand."""
    w = series_window(keys, date_col)
    nxt = df.select("*", F.lead(clean_value(df, stock_col)).over(w).alias("_next_stock"))
    return nxt.select(*df.columns, trailing_min_next_stock(horizon, keys, date_col)
                      .alias("future_stock_min"))


def stockout_label(df: DataFrame, horizon: int = DEFAULT_HORIZON, keys=SERIES_KEYS,
                   stock_col: str = "stock_on_hand", sales_col: str = "sales",
                   date_col: str = DATE_COL, mode: str = CODED,
                   label_col: str = "label") -> DataFrame:
    """Append the 0/1 stock-out label; raises ``ValueError`` naming missing inputs."""
    _check(df, keys, stock_col, sales_col, date_col)
    nxt = with_next_values(df, keys, stock_col, sales_col, date_col)
    if mode == CODED:
        min_stock = trailing_min_next_stock(horizon, keys, date_col)
    elif mode == FORWARD:
        min_stock = forward_min_stock(nxt, horizon, keys, stock_col, date_col)
    else:
        raise ValueError(f"mode must be '{CODED}' or '{FORWARD}', not {mode!r}")
    return nxt.select(*df.columns, decide(min_stock).alias(label_col))


def labels_by_horizon(df: DataFrame, horizons, keys=SERIES_KEYS, stock_col: str = "stock_on_hand",
                      sales_col: str = "sales", date_col: str = DATE_COL) -> DataFrame:
    """One coded label column ``label_h{H}`` per horizon, all in one window pass."""
    _check(df, keys, stock_col, sales_col, date_col)
    nxt = with_next_values(df, keys, stock_col, sales_col, date_col)
    return nxt.select(*df.columns, *[decide(trailing_min_next_stock(h, keys, date_col))
                                     .alias(f"label_h{h}") for h in horizons])


def both_labels(df: DataFrame, horizon: int = DEFAULT_HORIZON, keys=SERIES_KEYS,
                stock_col: str = "stock_on_hand", sales_col: str = "sales",
                date_col: str = DATE_COL) -> DataFrame:
    """Coded and forward labels side by side, as ``coded`` and ``forward``."""
    _check(df, keys, stock_col, sales_col, date_col)
    nxt = with_next_values(df, keys, stock_col, sales_col, date_col)
    return nxt.select(*df.columns,
                      decide(trailing_min_next_stock(horizon, keys, date_col)).alias(CODED),
                      decide(forward_min_stock(nxt, horizon, keys, stock_col, date_col)).alias(FORWARD))


def seen_empty_stock(df: DataFrame, horizon: int = DEFAULT_HORIZON, keys=SERIES_KEYS,
                     stock_col: str = "stock_on_hand", date_col: str = DATE_COL) -> Column:
    """True when the part of the coded window at or before the row holds stock <= 0.

    That part is rows ``max(1, t-H+2) .. t``; row 0 never enters the window.
    """
    w = series_window(keys, date_col)
    stock = clean_value(df, stock_col)
    not_first = F.lag(F.col(date_col)).over(w).isNotNull()
    empty = F.when(not_first & stock.isNotNull() & (stock <= 0), 1).otherwise(0)
    return empty


def seen_flag(flag_col: str, horizon: int = DEFAULT_HORIZON, keys=SERIES_KEYS,
              date_col: str = DATE_COL) -> Column:
    """True when ``flag_col`` is set in that part; a horizon of one row has none."""
    if horizon < 2:
        return F.lit(False)
    w = series_window(keys, date_col)
    return F.max(flag_col).over(w.rowsBetween(-(horizon - 2), 0)) == 1
