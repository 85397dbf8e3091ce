"""The training job: feature table, time split, early-stopped fit, evaluation, persistence.

Layout below ``out_dir``: ``feature_table`` (the labelled features),
``stockout_model`` and ``stockout_model_features`` (the saved pipeline and its
ordered feature list), ``training_curve``, ``early_stopping`` (rounds trained,
best round and its validation AUC) and ``metrics`` (one row per split).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators.labels import CODED
from shelfsight.operators.metrics import metrics_report
from shelfsight.operators.split import date_cutoff, is_valid_column
from shelfsight.plans import model as M
from shelfsight.plans.features import build_feature_table, check_manifest, feature_columns
from shelfsight.schema import DEFAULT_HORIZON

ID_COLS = ["store_id", "item_id", "date"]


def paths(out_dir: str) -> dict[str, str]:
    names = ("feature_table", "stockout_model", "training_curve", "early_stopping", "metrics")
    return {n: f"{out_dir.rstrip('/')}/{n}" for n in names}


def with_split(table: DataFrame) -> DataFrame:
    """Add ``split`` ('train' or 'valid') by the 0.80 row quantile of the date."""
    cutoff = date_cutoff(table).select("cutoff").scalar()
    return table.withColumn("split", F.when(is_valid_column(cutoff), "valid").otherwise("train"))


def split_metrics(run: M.TrainingRun, table: DataFrame, path: str, threshold: float = 0.5) -> DataFrame:
    """Per split: rows, positives, ROC AUC, average precision, thresholded metrics.

    Ranking reads the scores more than once, so they are written to ``path`` first.
    """
    margin = M.prefix_margin(run.model, run.trees, run.best_round)
    scored = with_split(table).select("split", "label", margin.alias("margin")).select(
        "split", "label", M.margin_probability(F.col("margin")).alias("probability"))
    scored.write.mode("overwrite").parquet(path)
    stored = table.sparkSession.read.schema(scored.schema).parquet(path)
    return metrics_report(stored, score="probability", groups=["split"], threshold=threshold)


def train_stockout_model(spark: SparkSession, raw_panel: DataFrame, out_dir: str,
                         mode: str = CODED, horizon: int = DEFAULT_HORIZON, extra_columns: bool = False,
                         **overrides) -> DataFrame:
    """Train on the panel with a time split and write the model, curve and metrics.

    ``mode`` names the label rule to learn and ``horizon`` the rows that it looks
    at.  With ``extra_columns`` every further numeric column of the panel is a
    feature too.  Fails when the date column or another panel column is missing.
    Returns the per-split metrics table.
    """
    p = paths(out_dir)
    table = build_feature_table(raw_panel, horizon, mode=mode, extra_columns=extra_columns)
    table.write.mode("overwrite").parquet(p["feature_table"])
    table = spark.read.parquet(p["feature_table"])
    features = feature_columns(table) if extra_columns else check_manifest(table)
    split = with_split(table)
    train = split.where(F.col("split") == "train").drop("split")
    valid = split.where(F.col("split") == "valid").drop("split")
    run = M.train_with_early_stopping(spark, train, valid, f"{out_dir}/work", p["training_curve"],
                                      features, ID_COLS, **overrides)
    M.save_model(spark, run.model, p["stockout_model"], run.features)
    spark.createDataFrame([(run.rounds_trained, run.best_round, float(run.best_valid_auc))],
                          "rounds_trained int, best_round int, best_valid_auc double") \
        .write.mode("overwrite").parquet(p["early_stopping"])
    metrics = split_metrics(run, table, f"{out_dir}/work/scored")
    metrics.write.mode("overwrite").parquet(p["metrics"])
    return spark.read.parquet(p["metrics"])
