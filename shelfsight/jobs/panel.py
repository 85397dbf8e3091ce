"""Jobs on the daily panel: calendar and series features, labels, quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.functions import calendar as cal
from shelfsight.functions.numeric import days_of_cover as cover
from shelfsight.jobs.common import KEYS, ROW_KEY, out_dir, panel, write_table
from shelfsight.operators import labels as L
from shelfsight.operators import panel as P
from shelfsight.operators import quality as Q
from shelfsight.operators.aggregates import store_item_means, store_means
from shelfsight.operators.series import clean_value, is_last_row, lag_columns, rolling_features, series_window
from shelfsight.operators.split import APPROX_ACCURACY
from shelfsight.plans import features as FT
from shelfsight.schema import DATE_COL, PANEL_COLUMNS, SENTINEL
from shelfsight.sources.tables import read_panel

# ------------------------------------------------------------------ calendar

def day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day-of-week feature per distinct panel row, Monday 0 to Sunday 6."""
    return panel(spark, tables_dir, ROW_KEY).select(*ROW_KEY, cal.day_of_week(DATE_COL).alias("dayofweek"))


def month_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar month feature per distinct panel row."""
    return panel(spark, tables_dir, ROW_KEY).select(*ROW_KEY, cal.month_of(DATE_COL).alias("month"))


def iso_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISO-8601 week feature per distinct panel row."""
    return panel(spark, tables_dir, ROW_KEY).select(*ROW_KEY, cal.iso_week(DATE_COL).alias("weekofyear"))


# ---------------------------------------------------------- series features

def lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales 1, 7 and 14 rows earlier in each series."""
    rows = panel(spark, tables_dir, [*ROW_KEY, "sales"])
    return rows.select(*ROW_KEY, *lag_columns(rows))


def _rolling(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    rows = panel(spark, tables_dir, [*ROW_KEY, "sales"])
    out = rolling_features(rows)
    return out.select(*ROW_KEY, *[c for c in out.columns if c.startswith(f"sales_{kind}_")])


def rolling_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sales over the 7, 14 and 28 rows before each row."""
    return _rolling(spark, tables_dir, "rmean")


def rolling_std(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample standard deviation of sales over the 7, 14 and 28 rows before each row."""
    return _rolling(spark, tables_dir, "rstd")


def with_cover(rows: DataFrame) -> DataFrame:
    """Add ``sales_rmean_7`` and ``days_of_cover`` to rows with ``sales`` and ``stock_on_hand``."""
    mean7 = F.avg(clean_value(rows, "sales")).over(series_window().rowsBetween(-7, -1))
    with_mean = rows.withColumn("sales_rmean_7", mean7)
    return with_mean.withColumn("days_of_cover", cover(clean_value(with_mean, "stock_on_hand"),
                                                       F.col("sales_rmean_7")))


def days_of_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing stock over the recent 7-row mean sales, -1 when undefined."""
    rows = panel(spark, tables_dir, [*ROW_KEY, "sales", "stock_on_hand"])
    return with_cover(rows).select(*ROW_KEY, "days_of_cover")


def lowest_cover_latest(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` series with the fewest days of cover on their latest date.

    The latest row is found with the series window already in use (no second
    shuffle); the ranking is a distributed top-k (per-partition heaps merged).
    """
    rows = panel(spark, tables_dir, [*ROW_KEY, "sales", "stock_on_hand"])
    latest = with_cover(rows).withColumn("_last", is_last_row()).where("_last")
    ranked = latest.orderBy("days_of_cover", *KEYS).limit(top)
    order = F.row_number().over(_rank_window(["days_of_cover", *KEYS]))
    return ranked.select(*ROW_KEY, "stock_on_hand", "sales_rmean_7", "days_of_cover",
                         order.cast("int").alias("rank"))


def _rank_window(order_cols):
    from pyspark.sql import Window
    return Window.orderBy(*order_cols)


def next_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next row's closing stock and sales on every series row."""
    rows = panel(spark, tables_dir, [*ROW_KEY, "sales", "stock_on_hand"])
    w = series_window()
    return rows.select(*ROW_KEY, F.lead("stock_on_hand").over(w).alias("next_stock"),
                       F.lead("sales").over(w).alias("next_sales"))


def store_item_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each series' mean daily sales over all its dates."""
    rows = panel(spark, tables_dir, [*ROW_KEY, "sales"])
    return store_item_means(rows)


def store_mean_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each store's pooled mean sales over all its rows (-1 when none)."""
    rows = panel(spark, tables_dir, [*ROW_KEY, "sales"])
    means = store_means(rows)
    return means.select("store_id", "rows", F.coalesce("store_mean_item", F.lit(float(SENTINEL)))
                        .alias("store_mean_item"))


def approx_cover_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of days of cover per store, approximately.

    ``percentile_approx`` keeps a bounded quantile sketch per store and merges
    sketches map-side, so a store holding a large share of rows costs no more
    memory than a small one.
    """
    rows = panel(spark, tables_dir, [*ROW_KEY, "sales", "stock_on_hand"])
    q = F.percentile_approx("days_of_cover", [0.5, 0.9, 0.99], APPROX_ACCURACY)
    agg = with_cover(rows).groupBy("store_id").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("store_id", "rows", *[F.col("_q")[i].alias(n)
                                            for i, n in enumerate(("q50", "q90", "q99"))])


def approx_series_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Input rows and an approximate distinct item count per store (HyperLogLog++)."""
    raw = read_panel(spark, tables_dir)
    return raw.groupBy("store_id").agg(F.count(F.lit(1)).alias("rows"),
                                       F.approx_count_distinct("item_id", 0.01).alias("items"))


# -------------------------------------------------------------------- labels

def _label_rows(spark, tables_dir):
    return panel(spark, tables_dir, [*ROW_KEY, "sales", "stock_on_hand"])


def rolling_min_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum next-row stock over the trailing 7-row label horizon."""
    rows = _label_rows(spark, tables_dir)
    return L.rolling_min_stock(rows).select(*ROW_KEY, "future_stock_min")


def stockout_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coded stock-out label (horizon 7) per distinct panel row."""
    return L.stockout_label(_label_rows(spark, tables_dir)).select(*ROW_KEY, "label")


def stockout_label_forward(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented, forward-looking stock-out label (horizon 7)."""
    return L.stockout_label(_label_rows(spark, tables_dir), mode=L.FORWARD).select(*ROW_KEY, "label")


def drop_unlabeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows whose label is present (all of them for the coded label)."""
    labelled = L.stockout_label(_label_rows(spark, tables_dir))
    return labelled.dropna(subset=["label"]).select(*ROW_KEY, "label")


def label_mode_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store: rows, positives of both label rules and rows where they differ."""
    both = L.both_labels(_label_rows(spark, tables_dir))
    return both.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("coded") == 1).alias("coded_positives"),
        F.count_if(F.col("forward") == 1).alias("forward_positives"),
        F.count_if(F.col("coded") != F.col("forward")).alias("disagreements"))


HORIZONS = (1, 3, 7, 14, 28)


def label_rate_by_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of coded stock-out labels for horizons 1, 3, 7, 14 and 28."""
    labelled = L.labels_by_horizon(_label_rows(spark, tables_dir), HORIZONS)
    sums = labelled.agg(F.count(F.lit(1)).alias("rows"),
                        *[F.sum(f"label_h{h}").cast("bigint").alias(f"p{h}") for h in HORIZONS])
    pairs = ", ".join(f"{h}, p{h}" for h in HORIZONS)
    stacked = sums.select("rows", F.expr(f"stack({len(HORIZONS)}, {pairs}) AS (horizon, positives)"))
    return stacked.select(F.col("horizon").cast("int"), "rows", "positives",
                          F.try_divide(F.col("positives").cast("double"), F.col("rows")).alias("positive_rate"))


def leaky_positive_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, coded positives already implied by an empty stock count seen by the row."""
    rows = _label_rows(spark, tables_dir)
    labelled = L.stockout_label(rows).withColumn("_empty", L.seen_empty_stock(rows))
    seen = labelled.withColumn("_seen", L.seen_flag("_empty"))
    agg = seen.groupBy("store_id").agg(
        F.count_if(F.col("label") == 1).alias("positives"),
        F.count_if((F.col("label") == 1) & F.col("_seen")).alias("seen_positives"))
    return agg.withColumn("seen_share", F.try_divide(F.col("seen_positives").cast("double"),
                                                     F.col("positives")))


def stockout_rate_by_store_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store and month: rows, out-of-stock rows and coded stock-out labels."""
    labelled = L.stockout_label(_label_rows(spark, tables_dir))
    month = F.trunc(DATE_COL, "month").alias("month")
    agg = labelled.groupBy("store_id", month).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("stock_on_hand") <= 0).alias("out_of_stock_rows"),
        F.count_if(F.col("label") == 1).alias("positives"))
    return agg.withColumn("positive_rate", F.col("positives") / F.col("rows"))


def stockout_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal run of adjacent series rows with no stock on hand."""
    return Q.stockout_episodes(panel(spark, tables_dir, [*ROW_KEY, "stock_on_hand"]))


# ------------------------------------------------------------- panel hygiene

def prepare_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row with its date parsed strictly, in date order with ``seq``."""
    return P.prepare_dataset(read_panel(spark, tables_dir))


def sort_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row ordered by date alone, with its position ``seq``."""
    raw = read_panel(spark, tables_dir)
    return P.number_by_date(P.with_parsed_date(raw.select(*PANEL_COLUMNS)))


def sort_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct panel rows ordered by series key and date, with its position ``seq``."""
    return P.sort_by_series(read_panel(spark, tables_dir).select(*PANEL_COLUMNS))


def fill_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every panel row with missing, NaN or infinite numbers replaced by -1."""
    return P.fill_sentinel(read_panel(spark, tables_dir).select(*PANEL_COLUMNS))


def stock_flow_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows whose closing stock does not follow from the previous row's stock flow."""
    return Q.stock_flow_breaks(panel(spark, tables_dir, [*ROW_KEY, "shipments_received", "sales",
                                                         "stock_on_hand"]))


def panel_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-store validation of the raw panel, written as a report table."""
    raw = P.with_parsed_date(read_panel(spark, tables_dir).select(*PANEL_COLUMNS))
    return write_table(spark, Q.panel_quality_report(raw),
                       out_dir(spark, tables_dir, "panel_quality_report"))


def duplicate_panel_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys carried by several rows, written to a quarantine table."""
    raw = P.with_parsed_date(read_panel(spark, tables_dir).select(*PANEL_COLUMNS))
    return write_table(spark, Q.repeated_keys(raw), out_dir(spark, tables_dir, "quarantine_keys"))


# ------------------------------------------------------------- feature table

def build_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled 25-column feature table, written as Parquet."""
    table = FT.build_feature_table(read_panel(spark, tables_dir))
    return write_table(spark, table, out_dir(spark, tables_dir, "feature_table"))


def feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 21 model features in manifest order, then the integer label."""
    return FT.feature_matrix(FT.build_feature_table(read_panel(spark, tables_dir)))
