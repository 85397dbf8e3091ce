"""Parquet tables of the inventory warehouse.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``.  Readers
return lazy DataFrames, so later ``select`` and ``filter`` calls prune columns
and push predicates into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def panel_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/stock_daily.parquet"


def read_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw daily panel ``stock_daily``, date still as ISO text."""
    return read_table(spark, tables_dir, "stock_daily")


def read_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily demand and receipts of stores that report no stock counts."""
    return read_table(spark, tables_dir, "store_demand")


def read_assortment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store-item master with opening stock and base demand."""
    return read_table(spark, tables_dir, "assortment")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored JSON scoring requests."""
    return read_table(spark, tables_dir, "score_requests")


def read_holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Back-test probabilities with observed outcomes."""
    return read_table(spark, tables_dir, "holdout_scores")


def parse_iso_date(df: DataFrame, col: str) -> Column:
    """The column as a DATE, read strictly as ``YYYY-MM-DD`` text.

    A NULL or a text that is not a valid ISO day fails the job instead of
    silently turning into NULL.  DATE columns pass through; timestamps keep
    their calendar day.
    """
    dtype = df.schema[col].dataType
    c = F.col(col)
    if isinstance(dtype, DateType):
        checked = c
    elif isinstance(dtype, (TimestampType, TimestampNTZType)):
        checked = F.to_date(c)
    elif isinstance(dtype, StringType):
        checked = F.when(c.rlike(ISO_DAY), F.to_date(c, "yyyy-MM-dd")).otherwise(
            F.raise_error(F.concat(F.lit(f"not an ISO day in column {col}: "), c)))
    else:
        raise TypeError(f"column {col} has type {dtype.simpleString()}, not a date")
    return F.when(c.isNull(), F.raise_error(F.lit(f"null value in date column {col}"))).otherwise(
        checked).cast("date")
