"""Shared inputs of the jobs: the deduplicated panel and output locations."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfsight import __version__
from shelfsight.operators.panel import panel_rows_by_series
from shelfsight.schema import DATE_COL, PANEL_COLUMNS, SERIES_KEYS
from shelfsight.session import job_dir
from shelfsight.sources.tables import read_panel

KEYS = list(SERIES_KEYS)
ROW_KEY = [*KEYS, DATE_COL]


def out_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    return job_dir(spark, tables_dir, f"v{__version__}", name)


def panel(spark: SparkSession, tables_dir: str, columns=PANEL_COLUMNS) -> DataFrame:
    """Distinct panel rows restricted to ``columns`` (keys and date always kept).

    Repeats of a (store, item, date) key are exact copies, so deduplicating the
    projected columns equals deduplicating whole rows, and the scan reads only
    the columns the job needs.
    """
    cols = [*ROW_KEY, *[c for c in columns if c not in ROW_KEY]]
    return panel_rows_by_series(read_panel(spark, tables_dir).select(*cols))


def write_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing the previous run's output) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False
