"""Back-testing by walking forward: train on the past, score the next quarter, move on.

A quarter is scored by a classifier that has seen earlier days only.  Lags and
rolling features look back anyway; the two group means don't, as they cover all
dates of the feature table, so every fold gets its own from the sales before its
quarter.  These come from one small table of sums per series and quarter.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators.joins import attach
from shelfsight.operators.metrics import metrics_report
from shelfsight.operators.series import clean_value
from shelfsight.plans import model as M
from shelfsight.plans.training import ID_COLS, with_split
from shelfsight.schema import DATE_COL, DEFAULT_THRESHOLD, FEATURES, SENTINEL, SERIES_KEYS

# Days of history before the first quarter that is scored.
MIN_HISTORY_DAYS = 365
# Folds trained at once: each fits its trees in one task, so the others' cores are free.
PARALLEL_FOLDS = 4
GROUP_MEANS = {"store_item_mean": list(SERIES_KEYS), "store_mean_item": [SERIES_KEYS[0]]}


def quarter_of(day) -> F.Column:
    return F.trunc(day, "quarter")


def sales_by_quarter(panel: DataFrame) -> DataFrame:
    """Sum and count of the known sales of each series and quarter; ``panel`` has no repeats."""
    sales = clean_value(panel, "sales")
    return panel.groupBy(*SERIES_KEYS, quarter_of(DATE_COL).alias("quarter")).agg(
        F.sum(sales).alias("total"), F.count(sales).alias("known"))


def with_earlier_means(table: DataFrame, totals: DataFrame, quarter: date) -> DataFrame:
    """``table`` with group means over the days before ``quarter`` only; -1 where there are none."""
    out, earlier = table.drop(*GROUP_MEANS), totals.where(F.col("quarter") < F.lit(quarter))
    for name, keys in GROUP_MEANS.items():
        mean = F.try_divide(F.sum("total").cast("double"), F.sum("known").cast("double"))
        means = earlier.groupBy(*keys).agg(F.coalesce(mean, F.lit(float(SENTINEL))).alias(name))
        out = attach(out, means, keys)
    return out.select(*[F.coalesce(F.col(c), F.lit(float(SENTINEL))).alias(c) if c in GROUP_MEANS else F.col(c)
                        for c in table.columns])


def folds(table: DataFrame, min_history_days: int = MIN_HISTORY_DAYS) -> list[tuple[date, int]]:
    """Each quarter that is scored, with the number of rows dated before it."""
    quarters = table.groupBy(quarter_of(DATE_COL).alias("quarter")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(DATE_COL).alias("first")).orderBy("quarter").collect()
    found, before = [], 0
    for q in quarters:
        if (q["quarter"] - quarters[0]["first"]).days >= min_history_days:
            found.append((q["quarter"], before))
        before += q["rows"]
    return found


def score_quarter(spark: SparkSession, table: DataFrame, totals: DataFrame, quarter: date, work_dir: str,
                  features=FEATURES, **settings) -> DataFrame:
    """The quarter's rows with ``probability``, from a classifier trained on earlier rows.

    The latest fifth of the earlier rows chooses the number of rounds.
    """
    known = with_earlier_means(table, totals, quarter)
    past = with_split(known.where(F.col(DATE_COL) < F.lit(quarter)))
    train, valid = (past.where(F.col("split") == s).drop("split") for s in ("train", "valid"))
    run = M.train_with_early_stopping(spark, train, valid, work_dir, None, features, ID_COLS, **settings)
    now = known.where(quarter_of(DATE_COL) == F.lit(quarter)).select(*ID_COLS, "label", *features)
    return M.probability(run.model, now).select(*ID_COLS, "probability", "label")


def walk_forward(spark: SparkSession, table: DataFrame, totals: DataFrame, out_dir: str,
                 threshold: float = DEFAULT_THRESHOLD, parallel: int = PARALLEL_FOLDS, **settings) -> DataFrame:
    """Metrics of every quarter, each scored by a classifier trained on earlier days only.

    ``table`` is a stored feature table and ``totals`` its ``sales_by_quarter``.
    All scored rows are written to ``out_dir``/scored, one partition a quarter.
    A panel too short for any fold gives no rows.
    """
    rounds = folds(table)
    scored = f"{out_dir}/scored"

    def run(fold: tuple[date, int]) -> None:
        quarter = fold[0]
        rows = score_quarter(spark, table, totals, quarter, f"{out_dir}/work/{quarter}", **settings)
        rows.write.mode("overwrite").parquet(f"{scored}/quarter={quarter}")

    with ThreadPoolExecutor(parallel) as pool:
        list(pool.map(inheritable_thread_target(spark)(run), rounds))
    sizes = spark.createDataFrame(rounds, "quarter date, train_rows bigint")
    schema = f"quarter date, {', '.join(f'{k} bigint' for k in SERIES_KEYS)}, date date, probability double, label int"
    rows = spark.read.schema(schema).parquet(scored) if rounds else spark.createDataFrame([], schema)
    report = metrics_report(rows, score="probability", groups=["quarter"], threshold=threshold)
    return sizes.join(report, "quarter")
