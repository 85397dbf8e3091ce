"""Jobs of the time split: cutoff date, split flags and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsight.jobs.common import ROW_KEY, panel
from shelfsight.operators import split as S


def date_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, interpolated 0.80 row quantile of the panel's dates."""
    return S.date_cutoff(panel(spark, tables_dir, ROW_KEY))


def approx_date_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 0.80 row quantile of the dates, within 1/10,000 in rank."""
    return S.approx_date_cutoff(panel(spark, tables_dir, ROW_KEY))


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct panel row flagged training (date <= cutoff) or validation."""
    return S.time_split(panel(spark, tables_dir, ROW_KEY)).select(*ROW_KEY, "is_valid")


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct panel rows on each side of the split."""
    return S.split_counts(S.time_split(panel(spark, tables_dir, ROW_KEY)))
