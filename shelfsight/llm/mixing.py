"""Documents sampled so that sources, languages and topics reach target weights."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfsight.llm.storage import save
from shelfsight.operators.joins import attach

# Largest relative miss of a target share at which raking stops, and the most rounds.
TOLERANCE = 1e-3
ROUNDS = 30
ROUNDS_PER_TABLE = 5
# Share of the sample's weight that combinations too small for their targets may
# lack.  Without it, a few rare rows would decide how much of a corpus stays.
SHORTFALL = 0.01
# Topics by tell-tale strings, in lower case; the first topic that has one in the text counts.
TOPICS = {
    "legal": ("license", "licence", "copyright", "all rights reserved"),
    "contact": ("@", "http://", "https://", "www."),
    "table": (" | ",),
}


def topic_of(text: Column, topics: dict[str, tuple[str, ...]] | None = None) -> Column:
    """The first topic with a string that occurs in the text, else ``prose``."""
    small = F.lower(text)
    rules = [(name, reduce(Column.__or__, [F.contains(small, F.lit(s)) for s in strings]))
             for name, strings in (topics or TOPICS).items()]
    return reduce(lambda rest, rule: F.when(rule[1], rule[0]).otherwise(rest), reversed(rules), F.lit("prose"))


def tempered(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target shares ``column``, ``target``: today's shares raised to ``power``.

    1 keeps the mixture, 0 makes all values equal; between them, a source that
    fills the corpus gives way to the others.
    """
    shares = cells.groupBy(column).agg(F.pow(F.sum("weight"), F.lit(power)).alias("target"))
    return shares.withColumn("target", F.col("target") / F.sum("target").over(Window.partitionBy()))


def rake(cells: DataFrame, targets: dict[str, DataFrame]) -> DataFrame:
    """Iterative proportional fitting: add ``fitted`` to ``cells``.

    ``cells`` has a ``weight`` for each combination of the target columns.  Each
    round scales the fitted weights so that one marginal after another meets
    its target.  Values without a target get none of the weight; targets of
    absent values are left out of the sum.
    """
    total = Window.partitionBy()
    out = cells.withColumn("fitted", F.col("weight") / F.sum("weight").over(total))
    for column, target in targets.items():
        share = target.select(F.col(column).alias("_key"), F.col("target").alias(f"_{column}"))
        out = (out.join(share, out[column].eqNullSafe(share["_key"]), "left").drop("_key")
               .withColumn(f"_{column}", F.coalesce(f"_{column}", F.lit(0.0))))
    out = save(out, "raking")
    for _ in range(0, ROUNDS, ROUNDS_PER_TABLE):
        for _ in range(ROUNDS_PER_TABLE):
            for column in targets:
                now = F.sum("fitted").over(Window.partitionBy(column))
                out = out.withColumn("fitted", F.when(now > 0, F.col("fitted") * F.col(f"_{column}") / now)
                                     .otherwise(0.0))
        out = save(out, "raking")
        misses = [out.groupBy(c).agg(F.max(f"_{c}").alias("t"), F.sum("fitted").alias("f"))
                  .select((F.abs(F.col("f") / F.sum("f").over(total) - F.col("t") / F.sum("t").over(total))
                           / F.greatest("t", F.lit(1e-9))).alias("miss")) for c in targets]
        worst = reduce(DataFrame.union, misses).agg(F.max("miss")).first()[0]
        if worst is None or worst <= TOLERANCE:
            break
    return out.drop(*[f"_{c}" for c in targets])


def sampling_rates(cells: DataFrame, shortfall: float = SHORTFALL) -> DataFrame:
    """Add ``probability`` to raked ``cells``: the largest rates that still meet the targets.

    A common scale turns ``fitted`` into the weight to keep; a cell that has less
    stays whole.  What such cells lack together is at most ``shortfall`` of all
    fitted weight.  As the cells that must grow the most lack the most, it is
    enough that each run of them, from the first on, keeps within this bound.
    """
    total, ahead = Window.partitionBy(), Window.orderBy(F.desc("ratio")).rowsBetween(Window.unboundedPreceding, 0)
    wanted = F.sum("fitted").over(ahead) - shortfall * F.sum("fitted").over(total)
    return (cells.withColumn("ratio", F.col("fitted") / F.col("weight"))
            .withColumns({"wanted": wanted, "present": F.sum("weight").over(ahead)})
            .withColumn("scale", F.min(F.when(F.col("wanted") > 0, F.col("present") / F.col("wanted"))).over(total))
            .withColumn("probability", F.least(F.lit(1.0), F.col("ratio") * F.coalesce("scale", F.lit(0.0))))
            .drop("ratio", "wanted", "present", "scale"))


def mix_documents(docs: DataFrame, targets: dict[str, DataFrame | float], seed: int = 0) -> DataFrame:
    """Sample ``docs`` so that its ``weight`` follows the target shares.

    ``targets`` maps a column to a table of shares (the column and ``target``)
    or to the power for ``tempered``.  Adds ``probability`` (or replaces it), the
    calibrated chance of each row.  As many documents stay as the targets allow: rare
    combinations stay whole, and what they lack of their targets is at most
    ``SHORTFALL`` of the sample.  The draw is a hash of doc_id, text and
    ``seed``: a rerun keeps the same rows, and repeated rows share their fate.  Null column values are a group of their own; a null weight
    counts as 0, and a combination without any weight is kept.  An empty table gives an empty result.
    """
    columns = list(targets)
    weighted = docs.drop("probability").withColumn("weight", F.coalesce("weight", F.lit(0)))
    cells = save(weighted.groupBy(*columns).agg(F.sum("weight").cast("double").alias("weight"))
                 .where("weight > 0"), "mixture")
    tables = {c: tempered(cells, c, t) if isinstance(t, (int, float)) else t for c, t in targets.items()}
    rates = save(sampling_rates(rake(cells, tables)).select(*columns, "probability"), "rates")
    drawn = F.xxhash64(F.lit(seed), "doc_id", "text") / F.lit(2.0 ** 64) + 0.5
    return (attach(weighted, rates, columns, "left")
            .withColumn("probability", F.coalesce("probability", F.lit(1.0)))
            .where(drawn < F.col("probability")))
