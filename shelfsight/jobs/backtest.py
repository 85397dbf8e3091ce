"""Jobs on back-test scores: thresholded decisions and classification metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfsight.operators import metrics as M
from shelfsight.sources.tables import read_holdout_scores

RUN = ["run_name"]


def threshold_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock-out decision per scored row at threshold 0.5, inclusive."""
    scores = read_holdout_scores(spark, tables_dir)
    return scores.select("score_id", M.threshold_decision("p").alias("predicted"))


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC per back-test run, ties counting half."""
    m = M.ranking_metrics(read_holdout_scores(spark, tables_dir), groups=RUN, threshold=None)
    return m.select(*RUN, "positives", "negatives", "roc_auc")


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC AUC per run to within 0.005, from counts per score bucket."""
    return M.approx_roc_auc(read_holdout_scores(spark, tables_dir), groups=RUN)


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step-wise average precision per run, reported as ``pr_auc``."""
    m = M.ranking_metrics(read_holdout_scores(spark, tables_dir), groups=RUN, threshold=None)
    return m.select(*RUN, "positives", "pr_auc")


def precision_recall_f1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive-class precision, recall and F1 per run at threshold 0.5."""
    rates = M.with_rates(M.confusion_counts(read_holdout_scores(spark, tables_dir), groups=RUN))
    return rates.select(*RUN, "precision", "recall", "f1")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tn, fp, fn and tp per run at threshold 0.5."""
    return M.confusion_counts(read_holdout_scores(spark, tables_dir), groups=RUN)


def holdout_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per run with ranking, thresholded and confusion metrics."""
    return M.metrics_report(read_holdout_scores(spark, tables_dir), groups=RUN)


def metrics_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking metrics and confusion counts per run and store."""
    groups = [*RUN, "store_id"]
    m = M.ranking_metrics(read_holdout_scores(spark, tables_dir), groups=groups)
    return m.select(*groups, "rows", "positives", "roc_auc", "pr_auc", "tn", "fp", "fn", "tp")


def choose_decision_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability threshold with the best F1 per run, beside the F1 at one half."""
    return M.best_threshold(read_holdout_scores(spark, tables_dir), RUN).withColumnRenamed("f1_at_usual", "f1_at_half")
