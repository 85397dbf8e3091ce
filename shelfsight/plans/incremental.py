"""A feature table that follows its panel: new, late and corrected days cost only what they touch.

Features look back 28 rows at most, and a label looks one row ahead.  So a
series whose first changed day is d needs new values from the row before d on,
and 28 more rows to compute them.  The two group means change for every row of
a store, which would mean writing all of it again; they are therefore kept as
monthly sums and joined when the table is read.

Below the table's folder, ``rows`` holds panel columns, label and series features
and ``sales`` the sums, both partitioned by the month's ``first_day``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.operators.joins import attach
from shelfsight.operators.labels import stockout_label
from shelfsight.operators.panel import fill_sentinel, panel_rows, panel_rows_by_series
from shelfsight.operators.series import clean_value
from shelfsight.plans.features import series_features
from shelfsight.schema import DATE_COL, DEFAULT_HORIZON, DEFAULT_WINDOWS, PANEL_COLUMNS, SERIES_KEYS

KEYS = list(SERIES_KEYS)


def _computed(panel: DataFrame, horizon: int) -> DataFrame:
    return series_features(stockout_label(panel.select(*PANEL_COLUMNS), horizon)).withColumn("first_day", F.trunc(DATE_COL, "month"))


def _replace(df: DataFrame, path: str) -> None:
    """Replace the months that ``df`` holds, each as a whole."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("first_day").parquet(path)


def _sums(rows: DataFrame) -> DataFrame:
    """Days, sales and days with known sales of each series and month."""
    sales = clean_value(rows, "sales")
    return rows.groupBy("first_day", *KEYS).agg(F.count(F.lit(1)).alias("days"), F.sum(sales).alias("total"),
                                               F.count(sales).alias("known"))


def create_feature_table(raw_panel: DataFrame, folder: str, horizon: int = DEFAULT_HORIZON) -> None:
    """Write the feature table of a panel to ``folder``, ready for ``update_feature_table``.

    The sums come from the written rows, so the features are computed once.
    """
    _replace(_computed(panel_rows_by_series(raw_panel.select(*PANEL_COLUMNS)), horizon), f"{folder}/rows")
    _replace(_sums(raw_panel.sparkSession.read.parquet(f"{folder}/rows")), f"{folder}/sales")


def read_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The table with its group means and the sentinel for missing values, as ``build_feature_table`` gives it."""
    table, sums = spark.read.parquet(f"{folder}/rows").drop("first_day"), spark.read.parquet(f"{folder}/sales")
    for name, keys in (("store_item_mean", KEYS), ("store_mean_item", KEYS[:1])):
        mean = F.try_divide(F.sum("total").cast("double"), F.sum("known").cast("double")).alias(name)
        columns = table.columns
        table = attach(table, sums.groupBy(*keys).agg(mean), keys).select(*columns, name)
    return fill_sentinel(table)


def _changes(sums: DataFrame, delivered: DataFrame, context: int) -> DataFrame:
    """Per delivered series its first day, ``first``, and the month ``since`` which its rows are needed."""
    first = delivered.groupBy(*KEYS).agg(F.min(DATE_COL).alias("first"))
    back = Window.partitionBy(*KEYS).orderBy(F.desc("first_day")).rowsBetween(Window.unboundedPreceding, -1)
    # Days in the months between; the month of the first change itself may hold few earlier days.
    later = F.coalesce(F.sum(F.when(F.col("first_day") < F.trunc("first", "month"), F.col("days"))).over(back), F.lit(0))
    months = (sums.join(first, KEYS).withColumn("_later", later)
              .where((F.col("first_day") >= F.trunc("first", "month")) | (F.col("_later") < context)))
    needed = months.groupBy(*KEYS).agg(F.min("first_day").alias("since"))
    return first.join(needed, KEYS, "left").select(
        *KEYS, "first", F.least(F.coalesce("since", F.trunc("first", "month")), F.trunc("first", "month")).alias("since"))


def update_feature_table(spark: SparkSession, delivery: DataFrame, folder: str, staging: str,
                         horizon: int = DEFAULT_HORIZON) -> None:
    """Bring the table in ``folder`` up to date with a ``delivery`` of panel rows.

    A delivered row replaces that of its series and date, or is added.  Only
    delivered series are computed again, and only months from their first changed
    day on are written.  New months are complete in ``staging`` before the table
    changes, so an update that was interrupted can simply run again; delivering
    rows a second time changes nothing.
    """
    context = max(*DEFAULT_WINDOWS, horizon) + 1
    panel_rows(delivery.select(*PANEL_COLUMNS)).write.mode("overwrite").parquet(f"{staging}/delivered")
    delivered = spark.read.parquet(f"{staging}/delivered")
    if delivered.isEmpty():
        return
    stored = spark.read.parquet(f"{folder}/rows")
    _changes(spark.read.parquet(f"{folder}/sales"), delivered, context).write.mode("overwrite").parquet(f"{staging}/changes")
    changes = spark.read.parquet(f"{staging}/changes")
    series = changes.count()
    since = changes.agg(F.min("since")).first()[0]
    near = attach(stored.where(F.col("first_day") >= F.lit(since)), changes, KEYS, "inner", series).where("first_day >= since")
    kept = near.select(*PANEL_COLUMNS).join(delivered.select(*KEYS, DATE_COL), [*KEYS, DATE_COL], "left_anti")
    computed = attach(_computed(kept.unionByName(delivered), horizon), changes.drop("since"), KEYS, "inner", series)
    # The row before the first change is computed again, as its label looks ahead.
    ahead = F.lead(DATE_COL).over(Window.partitionBy(*KEYS).orderBy(DATE_COL))
    fresh = (computed.withColumn("_ahead", ahead)
             .where((F.col(DATE_COL) >= F.col("first")) | (F.col("_ahead") >= F.col("first"))))
    fresh.select(*stored.columns).write.mode("overwrite").parquet(f"{staging}/fresh")
    fresh = spark.read.parquet(f"{staging}/fresh")
    months = [r["first_day"] for r in fresh.select("first_day").distinct().collect()]
    untouched = stored.where(F.col("first_day").isin(months)).join(fresh.select(*KEYS, DATE_COL), [*KEYS, DATE_COL], "left_anti")
    untouched.unionByName(fresh).select(*stored.columns).write.mode("overwrite").parquet(f"{staging}/months")
    complete = spark.read.parquet(f"{staging}/months")
    _replace(complete, f"{folder}/rows")
    _replace(_sums(complete), f"{folder}/sales")
