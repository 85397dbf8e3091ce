"""Refitting a served model on newer days, behind a comparison on the latest ones."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.operators.metrics import metrics_report
from shelfsight.operators.split import date_cutoff, is_valid_column
from shelfsight.plans import model as M
from shelfsight.schema import DATE_COL, SERIES_KEYS

TEST_DAYS = 28
ROW_KEY = [*SERIES_KEYS, DATE_COL]
RESULT = ("model string, train_rows long, test_rows long, positives long, roc_auc double, pr_auc double, "
          "serves boolean")


def retrain_and_compare(spark: SparkSession, current: PipelineModel, table: DataFrame, serving_path: str,
                        test_days: int = TEST_DAYS, **settings) -> DataFrame:
    """Fit a new model on all days before the last ``test_days`` and compare both on those.

    The new model gets as many rounds as ``current`` kept and no validation data.
    It serves if its average precision is known and no lower; that model and its
    feature list are written to ``serving_path``.  Returns one row per model.
    """
    features = M.model_features(current)
    cutoff = date_cutoff(table).select("cutoff").scalar()
    first_test_day = F.lit(table.agg(F.date_sub(F.max(DATE_COL), test_days - 1)).first()[0])
    older, test = table.where(F.col(DATE_COL) < first_test_day), table.where(F.col(DATE_COL) >= first_test_day)
    new = M.train_all_rounds(older, features, ROW_KEY, M.gbt_stage(current).getNumTrees, **settings).model

    models = {"current": current, "new": new}
    rows = test.select(*ROW_KEY, "label", *features)
    scored = [M.probability(m, rows).select(F.lit(name).alias("model"), *ROW_KEY, "label", "probability")
              for name, m in models.items()]
    found = {r["model"]: r for r in metrics_report(scored[0].unionByName(scored[1]), score="probability",
                                                   groups=["model"]).collect()}
    trained = table.agg(F.count_if(~is_valid_column(cutoff)).alias("current"),
                        F.count_if(F.col(DATE_COL) < first_test_day).alias("new")).first()
    before, after = found["current"]["pr_auc"], found["new"]["pr_auc"]
    serving = "new" if after is not None and (before is None or after >= before) else "current"
    M.save_model(spark, models[serving], serving_path)
    return spark.createDataFrame(
        [(m, trained[m], found[m]["rows"], found[m]["positives"], found[m]["roc_auc"], found[m]["pr_auc"],
          m == serving) for m in models], RESULT)
