"""Jobs of the stock-out model: training, evaluation, scoring and persistence checks.

``train_stockout_model`` trains once for each content of the panel and each
choice of label and settings, and returns the stored metrics after that (``retrain=True`` forces a new fit).  The other
jobs load the model of the present panel and fail when there is none.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.jobs.common import ROW_KEY, out_dir, table_exists, write_table
from shelfsight.operators.labels import CODED, FORWARD
from shelfsight.operators.metrics import metrics_report
from shelfsight.operators.requests import parse_requests
from shelfsight.operators.series import is_last_row
from shelfsight.plans import model as M
from shelfsight.plans import training as T
from shelfsight.plans.explain import explain_scores, leaf_games
from shelfsight.plans.features import build_feature_table
from shelfsight.plans.retrain import retrain_and_compare
from shelfsight.plans.scoring import RESPONSE_COLUMNS, complete_requests, score_requests, score_rows
from shelfsight.schema import DEFAULT_HORIZON, FEATURES
from shelfsight.session import content_tag
from shelfsight.sources.csv import read_panel_csv
from shelfsight.sources.tables import panel_path, read_panel, read_requests
from shelfsight.streaming.scoring import start_request_stream


def training_paths(spark: SparkSession, tables_dir: str, **settings) -> dict[str, str]:
    return T.paths(training_dir(spark, tables_dir, **settings))


def training_dir(spark: SparkSession, tables_dir: str, mode: str = CODED, horizon: int = DEFAULT_HORIZON,
                 **settings) -> str:
    """Where the model of the present panel, this label and these settings belongs."""
    made = {"mode": mode, "horizon": horizon, "features": FEATURES, **M.training_settings(**settings)}
    tag = hashlib.sha1(repr(sorted(made.items())).encode()).hexdigest()[:12]
    return out_dir(spark, tables_dir, f"training-{content_tag(spark, panel_path(tables_dir))}-{tag}")


def train_stockout_model(spark: SparkSession, tables_dir: str, retrain: bool = False, mode: str = CODED,
                         horizon: int = DEFAULT_HORIZON, **settings) -> DataFrame:
    """Per-split metrics of the classifier trained on the panel; trains if needed.

    ``horizon`` is the number of rows in which a shortage counts.  Another
    horizon, label rule or setting gives a model with a folder of its own.
    """
    folder = training_dir(spark, tables_dir, mode, horizon, **settings)
    metrics = T.paths(folder)["metrics"]
    if retrain or not table_exists(spark, metrics):
        return T.train_stockout_model(spark, read_panel(spark, tables_dir), folder, mode, horizon, **settings)
    return spark.read.parquet(metrics)


def forward_label_model(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """Per-split metrics of a classifier that learns the forward label.

    The coded label partly restates the stock a row already shows; these metrics
    tell how well stock-outs are forecast.  The model has a folder of its own.
    """
    return train_stockout_model(spark, tables_dir, mode=FORWARD, **settings)


def train_on_panel_csv(spark: SparkSession, csv_path: str, folder: str, **settings) -> DataFrame:
    """Train on a panel CSV in which every further numeric column becomes a feature.

    Writes the model, its ordered feature list and metrics to ``folder``.  Returns
    one row per feature: ``position``, ``feature``, its ``train_mean`` as the model
    saw it, and ``valid_roc_auc`` of the whole model.
    """
    rows = read_panel_csv(spark, csv_path, file_order=True)
    metrics = T.train_stockout_model(spark, rows, folder, extra_columns=True, **settings)
    paths = T.paths(folder)
    table = T.with_split(spark.read.parquet(paths["feature_table"])).where(F.col("split") == "train")
    features = M.load_features(spark, paths["stockout_model"])
    means = table.agg(*[F.avg(F.col(f).cast("double")).alias(f"_{f}") for f in features])
    lines = F.array(*[F.struct(F.lit(i).alias("position"), F.lit(f).alias("feature"), F.col(f"_{f}").alias("train_mean"))
                      for i, f in enumerate(features, 1)])
    auc = metrics.where(F.col("split") == "valid").select("roc_auc").scalar()
    return means.select(F.inline(lines)).select("*", auc.alias("valid_roc_auc"))


def saved_model(spark: SparkSession, tables_dir: str):
    """The saved model and feature list; a missing model is an error."""
    return M.load_model(spark, training_paths(spark, tables_dir)["stockout_model"])


def saved_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table that training stored for the present panel."""
    return spark.read.parquet(training_paths(spark, tables_dir)["feature_table"])


def evaluate_saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of the saved model on the validation split of the feature table."""
    model, _ = saved_model(spark, tables_dir)
    table = T.with_split(saved_feature_table(spark, tables_dir))
    valid = table.where(F.col("split") == "valid")
    scored = M.probability(model, valid.select(*ROW_KEY, "label", *M.model_features(model)))
    report = metrics_report(scored, score="probability", groups=[])
    return report.drop("split") if "split" in report.columns else report


def retrain_with_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refit the saved model on newer days; the better one on the latest days is written to serve."""
    model, _ = saved_model(spark, tables_dir)
    return retrain_and_compare(spark, model, saved_feature_table(spark, tables_dir),
                               out_dir(spark, tables_dir, "serving_model"))


def train_gbt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation rows scored by the classifier fitted on the training rows."""
    train_stockout_model(spark, tables_dir)
    model, _ = saved_model(spark, tables_dir)
    table = T.with_split(saved_feature_table(spark, tables_dir))
    valid = table.where(F.col("split") == "valid")
    return M.probability(model, valid.select(*ROW_KEY, "label", *M.model_features(model))) \
        .select(*ROW_KEY, "label", "probability")


def early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds trained, best round and best validation AUC of the training run."""
    train_stockout_model(spark, tables_dir)
    return spark.read.parquet(training_paths(spark, tables_dir)["early_stopping"])


def training_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and validation AUC every 50 rounds of the training run."""
    train_stockout_model(spark, tables_dir)
    return spark.read.parquet(training_paths(spark, tables_dir)["training_curve"])


def predict_proba(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model's stock-out probability for every feature-table row."""
    model, _ = saved_model(spark, tables_dir)
    table = saved_feature_table(spark, tables_dir)
    return M.probability(model, table.select(*ROW_KEY, *M.model_features(model))) \
        .select(*ROW_KEY, "probability")


def score_latest_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every series scored on its latest panel date."""
    model, _ = saved_model(spark, tables_dir)
    table = saved_feature_table(spark, tables_dir)
    latest = table.withColumn("_last", is_last_row()).where("_last")
    return score_rows(latest, model, ROW_KEY)


def explain_latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every feature raised or lowered each series' latest score, in log-odds."""
    path = training_paths(spark, tables_dir)["stockout_model"]
    model, _ = M.load_model(spark, path)
    latest = saved_feature_table(spark, tables_dir).withColumn("_last", is_last_row()).where("_last")
    return explain_scores(latest, model, leaf_games(spark, model, path), ROW_KEY)


def model_roundtrip(spark: SparkSession, tables_dir: str, rounds: int = 10) -> DataFrame:
    """Fit, save, reload and rescore; the largest score difference must be 0."""
    features = build_feature_table(read_panel(spark, tables_dir))
    table = T.with_split(write_table(spark, features, out_dir(spark, tables_dir, "roundtrip_features")))
    path = out_dir(spark, tables_dir, "roundtrip_model")
    train = table.where(F.col("split") == "train")
    model = M.make_pipeline(FEATURES, rounds).fit(M.fit_sample(train, ROW_KEY))
    M.save_model(spark, model, path)
    reloaded, features = M.load_model(spark, path)
    valid = table.where(F.col("split") == "valid").select(*ROW_KEY, *features)
    first = M.probability(model, valid, "_p1").select(*ROW_KEY, *features, "_p1")
    both = M.probability(reloaded, first, "_p2")
    diff = both.agg(F.coalesce(F.max(F.abs(F.col("_p1") - F.col("_p2"))), F.lit(0.0)).alias("d"))
    names = F.array(*[F.lit(f) for f in features])
    return diff.select(F.posexplode(names).alias("position", "feature"), "d").select(
        (F.col("position") + 1).cast("int").alias("position"), "feature",
        F.col("d").alias("max_score_diff"))


def score_requests_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One response per stored request, invalid ones flagged; written as Parquet."""
    model, _ = saved_model(spark, tables_dir)
    responses = score_requests(read_requests(spark, tables_dir), model)
    return write_table(spark, responses.select(*RESPONSE_COLUMNS),
                       out_dir(spark, tables_dir, "responses_batch"))


def score_completed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests scored on all features: those they leave out come from the series' history."""
    model, features = saved_model(spark, tables_dir)
    parsed = write_table(spark, parse_requests(read_requests(spark, tables_dir)),
                         out_dir(spark, tables_dir, "parsed_requests"))
    completed = complete_requests(parsed.where("valid"), saved_feature_table(spark, tables_dir), features)
    return score_rows(completed, model, ["request_id", "history_date"], with_features=True)


def score_requests_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request table scored as a stream into a checkpointed Parquet sink."""
    model, _ = saved_model(spark, tables_dir)
    # Another panel gives another model, whose responses need a sink of their own.
    tag = content_tag(spark, *[f"{tables_dir.rstrip('/')}/{t}.parquet" for t in ("stock_daily", "score_requests")])
    sink = out_dir(spark, tables_dir, f"responses_stream-{tag}")
    query = start_request_stream(spark, f"{tables_dir.rstrip('/')}/score_requests.parquet", model,
                                 sink, f"{sink}-checkpoint")
    query.awaitTermination()
    return spark.read.parquet(sink).select(*RESPONSE_COLUMNS)
