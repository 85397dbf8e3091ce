"""Shards of equal row counts that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.llm.storage import save

# Rows that one task ranks.  Sources larger than this are ranked in slices.
SLICE_ROWS = 50_000


def _ranked(df: DataFrame, stratum: list[str], by: Column, slices: int, order: list, name: str) -> DataFrame:
    """Add ``name``, the row number from 0 in each stratum, and ``_total``.

    ``by`` in [0, 1) cuts each stratum into slices that follow ``order``.  Their
    counts give the number of rows before each slice, so a stratum of any size
    is ranked by many tasks.
    """
    cut = df.withColumn("_slice", F.least(F.floor(by * slices), F.lit(slices - 1)))
    keys = [*stratum, "_slice"]
    counts = cut.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    over = Window.partitionBy(*stratum)
    before = F.sum("_n").over(over.orderBy("_slice")) - F.col("_n")
    counts = counts.select(*keys, before.alias("_before"), F.sum("_n").over(over).alias("_total"))
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return (cut.withColumn("_local", local).join(counts, keys)
            .withColumn(name, F.col("_before") + F.col("_local"))
            .drop("_slice", "_local", "_before"))


def interleave(rows: DataFrame, strata: str, tie: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (from 0 without gaps) to every row.

    Rows are shuffled by a seeded hash of the ``tie`` columns and ranked within
    their value of ``strata``.  Sorting all rows by rank / size of the stratum
    interleaves the strata in proportion, and equal cuts of that order give
    shards whose counts differ by one at most.

    Each stratum's ranks start at a seeded offset, so that many small strata
    spread over all shards instead of meeting in the middle one.

    Columns ``shard`` and ``slot`` of ``rows`` are replaced.  A null stratum is one of its own.  Rows equal in all ``tie`` columns are
    interchangeable.  With fewer rows than shards some shards are empty.
    """
    rows = rows.drop("shard", "slot")
    stratum = F.coalesce(F.concat(F.lit("="), F.col(strata).cast("string")), F.lit(""))
    draw = F.xxhash64(F.lit(seed), *tie)
    shuffled = rows.withColumns({"_stratum": stratum, "_draw": draw})
    n = rows.count()
    slices = max(1, -(-n // SLICE_ROWS))
    uniform = F.col("_draw") / F.lit(2.0 ** 64) + 0.5
    ranked = _ranked(shuffled, ["_stratum"], uniform, slices, ["_draw", *tie], "_rank")
    offset = F.xxhash64(F.lit(seed), "_stratum") / F.lit(2.0 ** 64) + 0.5
    ranked = save(ranked.withColumn("_share", (F.col("_rank") + offset) / F.col("_total")).drop("_total", "_rank"),
                  "interleave")
    order = ["_share", "_stratum", "_draw", *tie]
    placed = _ranked(ranked.withColumn("_all", F.lit(0)), ["_all"], F.col("_share"), slices, order, "_place")
    exact = F.expr(f"(_place * {shards}L) div {max(n, 1)}L")
    first = F.expr(f"(_shard * {n}L + {shards - 1}L) div {shards}L")
    return (placed.withColumn("_shard", exact).withColumn("slot", F.col("_place") - first)
            .withColumn("shard", F.col("_shard").cast("int"))
            .select(*rows.columns, "shard", F.col("slot").cast("long").alias("slot")))
