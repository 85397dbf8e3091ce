"""How numeric columns are distributed per month, and how far sent values are from the panel's own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.operators.history import look_up
from shelfsight.operators.joins import attach
from shelfsight.schema import DATE_COL, SENTINEL

QUANTILES = {"q05": 0.05, "q25": 0.25, "q50": 0.50, "q75": 0.75, "q95": 0.95}
# A quantile's rank is off by at most this share of the month's rows, inverted.
ACCURACY = 1_000


def monthly_profile(table: DataFrame, columns: list[str], in_training: Column, date_col: str = DATE_COL,
                    accuracy: int = ACCURACY) -> DataFrame:
    """One row per month and column: ``rows``, ``train_rows``, the exact ``mean`` and quantiles.

    ``in_training`` tells which rows belong to the training period.  Every task
    keeps one sketch per column and month, so only sketches are shuffled however
    many rows a month has.
    """
    shares = F.array(*[F.lit(q) for q in QUANTILES.values()])
    value = {c: F.col(c).cast("double") for c in columns}
    months = table.groupBy(F.trunc(date_col, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(in_training).alias("train_rows"),
        *[F.struct(F.avg(v).alias("mean"), F.percentile_approx(v, shares, F.lit(accuracy)).alias("at")).alias(f"_{c}")
          for c, v in value.items()])
    lines = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"_{c}.mean").alias("mean"), F.col(f"_{c}.at").alias("at"))
                      for c in columns])
    return months.select("month", "rows", "train_rows", F.inline(lines)).select(
        "month", "feature", "rows", "train_rows", "mean", *[F.col("at")[i].alias(q) for i, q in enumerate(QUANTILES)])


# Groups up to this size are sorted whole; of larger ones only the ranks around the middle.
SORTED_ROWS = 10_000
MIDDLE = (0.499, 0.501)


def medians(rows: DataFrame, groups: list[str], value: str) -> DataFrame:
    """The exact median of ``value`` per group, the mean of the middle two for an even count.

    Approximate quantiles first bound the ranks around the middle.  Everything
    below them is one count, so a group of any size leaves few rows to sort.
    Nulls don't count, and a group without values has no row.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*groups, F.col(value).alias("_v"))
    around = F.percentile_approx("_v", list(MIDDLE), 10_000)
    whole = F.count(F.lit(1)) <= SORTED_ROWS
    bounds = rows.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("_n"), F.when(whole, F.min("_v")).otherwise(around[0]).alias("_low"),
        F.when(whole, F.max("_v")).otherwise(around[1]).alias("_high"))
    near = attach(rows, bounds, groups, "inner").where("_v <= _high")
    counts = near.groupBy(*groups, "_n", F.when(F.col("_v") >= F.col("_low"), F.col("_v")).alias("_v")).agg(
        F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(*groups).orderBy(F.asc_nulls_first("_v")))
    at = lambda rank: F.min(F.when(F.col("_upto") >= F.expr(rank), F.col("_v")))
    return counts.withColumn("_upto", upto).groupBy(*groups).agg(
        ((at("(_n + 1) div 2") + at("_n div 2 + 1")) / 2).alias("median"))


def sent_against_known(sent: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Per month and feature, the values that clients ``sent`` beside those of ``table``.

    ``sent`` has ``month``, the series keys, ``day`` and the ``columns``.  ``sent``
    values are those not null; ``compared`` ones also have a value in the table for
    their series and day.  Means and the median gap are over the compared ones.
    """
    known = look_up(sent, table, columns, as_of=False)
    pair = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("sent"),
                     F.nullif(F.col(f"_known_{c}").cast("double"), F.lit(float(SENTINEL))).alias("known"))
            for c in columns]
    pairs = known.select("month", F.inline(F.array(*pair))).withColumn("gap", F.abs(F.col("sent") - F.col("known")))
    both = lambda c: F.when(F.col("gap").isNotNull(), F.col(c))
    report = pairs.groupBy("month", "feature").agg(
        F.count("sent").alias("sent"), F.count("gap").alias("compared"),
        F.avg(both("sent")).alias("sent_mean"), F.avg(both("known")).alias("panel_mean"))
    gaps = medians(pairs, ["month", "feature"], "gap").withColumnRenamed("median", "median_gap")
    return report.join(gaps, ["month", "feature"], "left")
