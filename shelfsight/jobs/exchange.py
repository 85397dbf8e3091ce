"""Exchange of the panel with other tools and datasets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfsight.jobs.common import out_dir, write_table
from shelfsight.schema import PANEL_COLUMNS
from shelfsight.sources.csv import read_panel_csv, write_panel_csv
from shelfsight.sources.tables import read_panel
from shelfsight.sources.wide_sales import panel_from_wide_sales


def panel_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every panel row as headered CSV (replacing the target) and read it back."""
    path = out_dir(spark, tables_dir, "panel_csv")
    write_panel_csv(read_panel(spark, tables_dir), path)
    return read_panel_csv(spark, path, date_as_text=True).select(*PANEL_COLUMNS)


def write_panel_from_wide_sales(spark: SparkSession, tables_dir: str, sales: DataFrame, weekly_prices: DataFrame,
                                first_day: dt.date) -> DataFrame:
    """Write the panel made of a sales table with one column per day, and read it back."""
    return write_table(spark, panel_from_wide_sales(sales, weekly_prices, first_day),
                       out_dir(spark, tables_dir, "panel_from_wide_sales"))
