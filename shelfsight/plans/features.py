"""The labelled feature table the stock-out model trains on.

One lazy plan: exact dedup, date parsing, the coded label, calendar, lag,
rolling, cover and group-mean features, then the sentinel fill.  Dedup and all
series windows share one shuffle on the series key, and the windows one sort; the
store mean is a small aggregate of keys, days and sales, joined back by store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfsight.functions.calendar import day_of_week, iso_week, month_of
from shelfsight.functions.numeric import days_of_cover, is_numeric
from shelfsight.operators.aggregates import add_group_means
from shelfsight.operators.joins import key_count
from shelfsight.operators.labels import CODED, stockout_label
from shelfsight.operators.panel import distinct_sales, fill_sentinel, panel_rows_by_series, require_columns
from shelfsight.operators.series import clean_value, lag_columns, rolling_features
from shelfsight.schema import (DATE_COL, DEFAULT_HORIZON, DEFAULT_LAGS, DEFAULT_WINDOWS,
                               FEATURES, NON_FEATURES, PANEL_COLUMNS, SERIES_KEYS)


def build_features(df: DataFrame, keys=SERIES_KEYS, date_col: str = DATE_COL,
                   lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS,
                   store_rows: int | None = None, sales: DataFrame | None = None) -> DataFrame:
    """Append the 15 derived features to a panel with parsed dates, then fill.

    Every NULL, NaN or infinite numeric value, input columns included, ends as -1.
    """
    derived = series_features(df, keys, date_col, lags, windows)
    return fill_sentinel(add_group_means(derived, keys, "sales", date_col, store_rows, sales))


def series_features(df: DataFrame, keys=SERIES_KEYS, date_col: str = DATE_COL,
                    lags=DEFAULT_LAGS, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Append the features that depend on a row's date and its series' earlier rows.

    Cover is computed before any fill, so a missing mean gives -1 cover rather
    than a cover of -1 sales.
    """
    base = df.columns
    calendar = [day_of_week(date_col).alias("dayofweek"), month_of(date_col).alias("month"),
                iso_week(date_col).alias("weekofyear")]
    derived = rolling_features(df.select(*base, *calendar, *lag_columns(df, "sales", lags, keys, date_col)),
                               "sales", windows, keys, date_col)
    mean7 = f"sales_rmean_{windows[0]}"
    if "stock_on_hand" in df.columns:
        cover = days_of_cover(clean_value(derived, "stock_on_hand"), F.col(mean7))
    else:
        cover = F.lit(-1.0)
    return derived.withColumn("days_of_cover", cover)


def label_and_features(panel: DataFrame, horizon: int = DEFAULT_HORIZON, keys=SERIES_KEYS,
                       date_col: str = DATE_COL, store_rows: int | None = None,
                       mode: str = CODED, sales: DataFrame | None = None) -> DataFrame:
    """Label and features of a deduplicated panel with parsed dates, in one window pass."""
    labelled = stockout_label(panel, horizon, keys, date_col=date_col, mode=mode)
    return build_features(labelled, keys, date_col, store_rows=store_rows, sales=sales)


def build_feature_table(raw_panel: DataFrame, horizon: int = DEFAULT_HORIZON,
                        keys=SERIES_KEYS, date_col: str = DATE_COL, mode: str = CODED,
                        extra_columns: bool = False) -> DataFrame:
    """Raw panel in, one labelled feature row per distinct (series, date) out.

    ``mode`` names the label rule, coded or forward; features don't depend on it.
    With ``extra_columns`` further numeric columns stay, each in its place; others
    are left out.  Fails when the date column or another panel column is missing.
    """
    require_columns(raw_panel, PANEL_COLUMNS, "the feature table")
    kept = [f.name for f in raw_panel.schema if f.name in PANEL_COLUMNS or is_numeric(f.dataType)] \
        if extra_columns else PANEL_COLUMNS
    panel = panel_rows_by_series(raw_panel.select(*kept), date_col, keys)
    stores = key_count(raw_panel, [keys[0]])
    return label_and_features(panel, horizon, keys, date_col, stores, mode, distinct_sales(raw_panel, date_col, keys))


def feature_columns(table: DataFrame) -> list[str]:
    """Every column but date, label and ids, in table order: the model's inputs."""
    return [c for c in table.columns if c not in NON_FEATURES]


def feature_matrix(table: DataFrame) -> DataFrame:
    """The feature columns in table order, then the label as an integer."""
    return table.select(*feature_columns(table), F.col("label").cast("int").alias("label"))


def check_manifest(table: DataFrame) -> list[str]:
    """The table's feature list, which must equal the model's 21-feature manifest."""
    features = feature_columns(table)
    if tuple(features) != FEATURES:
        raise ValueError(f"feature columns {features} differ from the manifest {list(FEATURES)}")
    return features
