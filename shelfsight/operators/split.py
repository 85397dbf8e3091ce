"""Time split of the panel at the 0.80 row quantile of the date.

The cutoff is the linearly interpolated quantile of the date over rows (a date
counts once per row carrying it), so it can fall inside a day, e.g. at 04:48.
Rows dated on or before it train; the rest validate; a date is never split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.schema import DATE_COL, TRAIN_FRACTION

MICROS_PER_DAY = 86_400_000_000
# percentile_approx accuracy: rank error at most 1/accuracy of the row count.
APPROX_ACCURACY = 10_000


def date_cutoff(panel: DataFrame, date_col: str = DATE_COL,
                fraction: float = TRAIN_FRACTION) -> DataFrame:
    """One row: ``cutoff`` (TIMESTAMP_NTZ, to the microsecond) and ``rows``.

    Rows sorted by date are numbered from 0; with ``h = fraction * (n - 1)`` and
    ``k = floor(h)`` the cutoff is ``d_k + (h - k) * (d_(k+1) - d_k)``.  The
    position is decimal arithmetic and the offset whole microseconds, so no
    floating-point rounding enters.  Rows are first counted per day (a map-side
    partial aggregate); the running counts then run over that table, which is
    bounded by the calendar, not by the row count.
    """
    per_day = panel.groupBy(date_col).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, 0)
    cum = per_day.select(date_col, F.sum("n").over(upto).alias("through"),
                         F.sum("n").over(Window.partitionBy()).alias("rows"))
    share = F.lit(repr(float(fraction))).cast("decimal(12,10)")
    h = share * (F.col("rows") - 1).cast("decimal(20,0)")
    with_pos = cum.withColumn("_k", F.floor(h).cast("bigint")).withColumn("_frac", h - F.floor(h))
    agg = with_pos.agg(
        F.min(F.when(F.col("through") > F.col("_k"), F.col(date_col))).alias("_dk"),
        F.min(F.when(F.col("through") > F.col("_k") + 1, F.col(date_col))).alias("_dk1"),
        F.first("_frac").alias("_frac"), F.first("rows").alias("rows"))
    upper = F.coalesce(F.col("_dk1"), F.col("_dk"))
    micros = (F.col("_frac") * F.datediff(upper, F.col("_dk")).cast("decimal(10,0)")
              * F.lit(MICROS_PER_DAY).cast("decimal(12,0)"))
    base = F.col("_dk").cast("timestamp_ntz")
    return agg.select(F.timestamp_add("MICROSECOND", F.round(micros).cast("bigint"), base).alias("cutoff"),
                      F.col("rows").cast("bigint").alias("rows"))


def approx_date_cutoff(panel: DataFrame, date_col: str = DATE_COL,
                       fraction: float = TRAIN_FRACTION,
                       accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """One row: exact ``rows`` and a data date near the ``fraction`` row quantile."""
    q = F.percentile_approx(F.unix_date(F.col(date_col)), F.lit(fraction), F.lit(accuracy))
    return panel.agg(F.count(F.lit(1)).alias("rows"), q.alias("_day")).select(
        "rows", F.date_from_unix_date(F.col("_day").cast("int")).alias("cutoff"))


def is_valid_column(cutoff: Column, date_col: str = DATE_COL) -> Column:
    """True for validation rows: the date, as midnight, is after the cutoff."""
    return F.col(date_col).cast("timestamp_ntz") > cutoff


def time_split(panel: DataFrame, date_col: str = DATE_COL,
               fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``is_valid``.  The cutoff enters as a scalar subquery, not a join."""
    cutoff = date_cutoff(panel, date_col, fraction).select("cutoff").scalar()
    return panel.withColumn("is_valid", is_valid_column(cutoff, date_col))


def split_counts(split: DataFrame) -> DataFrame:
    """Exactly two rows, ``train`` and ``valid``, with their row counts (0 if empty)."""
    counts = split.agg(F.count_if(~F.col("is_valid")).alias("train"),
                       F.count_if(F.col("is_valid")).alias("valid"))
    return counts.select(F.expr("stack(2, 'train', train, 'valid', valid) AS (split, rows)"))
