"""Column names, types and the model's feature manifest."""

from __future__ import annotations

# Series key and calendar column of the daily panel.
SERIES_KEYS: tuple[str, ...] = ("store_id", "item_id")
DATE_COL = "date"

# The nine panel columns in file order, with their Spark types.
PANEL_TYPES: dict[str, str] = {
    "date": "date",
    "store_id": "bigint",
    "item_id": "bigint",
    "price": "double",
    "on_promotion": "int",
    "is_holiday": "int",
    "shipments_received": "bigint",
    "sales": "bigint",
    "stock_on_hand": "bigint",
}
PANEL_COLUMNS: tuple[str, ...] = tuple(PANEL_TYPES)

# Columns left out of the feature matrix.
NON_FEATURES: frozenset[str] = frozenset({"date", "label", "store_id", "item_id"})

# The model's 21 input features, in the order the classifier sees them:
# six raw panel columns, then calendar, lag, rolling, cover and group-mean features.
FEATURES: tuple[str, ...] = (
    "price", "on_promotion", "is_holiday", "shipments_received", "sales", "stock_on_hand",
    "dayofweek", "month", "weekofyear", "sales_lag_1", "sales_lag_7", "sales_lag_14",
    "sales_rmean_7", "sales_rstd_7", "sales_rmean_14", "sales_rstd_14", "sales_rmean_28",
    "sales_rstd_28", "days_of_cover", "store_item_mean", "store_mean_item",
)

# Defaults of the feature and label steps.
DEFAULT_LAGS: tuple[int, ...] = (1, 7, 14)
DEFAULT_WINDOWS: tuple[int, ...] = (7, 14, 28)
DEFAULT_HORIZON = 7
SENTINEL = -1
COVER_EPSILON = 1e-6
DEFAULT_THRESHOLD = 0.5
TRAIN_FRACTION = 0.80

# Fields of a scoring request: required ids and date, four optional numbers,
# and the promotion flag that defaults to 0.
REQUEST_OPTIONAL_NUMBERS: tuple[str, ...] = ("sales_lag_1", "sales_rmean_7", "days_of_cover", "price")
