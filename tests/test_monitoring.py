"""Thresholds, drift, history look-ups, served scores and walking forward, on small tables."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfsight.jobs import model as jobs
from shelfsight.jobs.common import ROW_KEY, panel
from shelfsight.operators.drift import QUANTILES, monthly_profile
from shelfsight.operators.metrics import approx_roc_auc, best_threshold, metrics_report, ranking_metrics
from shelfsight.plans import model as M
from shelfsight.plans.features import build_feature_table
from shelfsight.plans.walk_forward import folds, sales_by_quarter, walk_forward, with_earlier_means
from shelfsight.schema import FEATURES
from shelfsight.sources.csv import write_panel_csv
from shelfsight.sources.tables import read_panel

DAY = dt.date(2024, 3, 1)


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="shelfsight-monitoring-")


@pytest.fixture(scope="module")
def features(spark, sf0001):
    path = os.path.join(new_folder(), "features")
    build_feature_table(read_panel(spark, sf0001)).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def small_model(features):
    return M.make_pipeline(FEATURES, 3).fit(M.fit_sample(features, ROW_KEY))


def test_best_threshold_example_ties_and_no_positives(spark):
    rows = [("r", p, y) for p, y in zip((0.9, 0.8, 0.8, 0.5, 0.3, 0.1), (1, 0, 1, 1, 0, 0))]
    rows += [("tie", 0.9, 1), ("tie", 0.4, 0), ("tie", 0.3, 0), ("tie", 0.2, 1), ("none", 0.7, 0)]
    table = spark.createDataFrame(rows, "run string, p double, label int")
    got = {r.run: tuple(r)[1:] for r in best_threshold(table, ["run"]).collect()}
    assert got["r"] == pytest.approx((0.5, 0.75, 1.0, 6 / 7, 6 / 7))
    # 0.9 gives 2/3, and so does 0.2: the higher one wins.
    assert got["tie"] == pytest.approx((0.9, 1.0, 0.5, 2 / 3, 2 / 3))
    assert got["none"] == (None, None, None, None, 0.0)


@pytest.mark.parametrize("low,width", [(0.0, 1.5e-5), (0.3, 1e-9), (0.0, 1.0)])
def test_approximate_area_of_crowded_scores(spark, low, width):
    r = random.Random(1)
    rows = [(low + width * r.betavariate(1 + y, 2), y) for y in (0, 1) for _ in range(500)]
    table = spark.createDataFrame(rows, "p double, label int")
    exact = ranking_metrics(table, threshold=None).first().roc_auc
    assert approx_roc_auc(table).first().roc_auc == pytest.approx(exact, abs=0.005)
    assert exact == pytest.approx(sum((p > n) + (p == n) / 2 for p, y in rows if y for n, z in rows if not z) / 250_000)


def test_quantiles_keep_their_rank_bounds(spark):
    r = random.Random(2)
    rows = [(DAY + dt.timedelta(r.randrange(60)), float(r.choice([-1, 0, r.gauss(0, 9)])), r.randrange(4)) for _ in range(5_000)]
    table = spark.createDataFrame(rows, "date date, month double, units int")
    got = monthly_profile(table, ["month", "units"], F.col("date") < "2024-03-11").collect()
    assert len(got) == 4
    for line in got:
        own = [row for row in rows if row[0].replace(day=1) == line.month]
        values = [row[1 + (line.feature == "units")] for row in own]
        assert line.rows == len(own) and line.train_rows == sum(row[0] < dt.date(2024, 3, 11) for row in own)
        assert line["mean"] == pytest.approx(sum(values) / len(values))
        for name, share in QUANTILES.items():
            assert line[name] in values
            assert sum(v < line[name] for v in values) <= (share + 0.01) * len(values)
            assert sum(v <= line[name] for v in values) >= (share - 0.01) * len(values)


def test_round_chosen_from_bounds_is_that_of_the_exact_curve(spark, features):
    train, valid = features.where("date < '2024-06-01'"), features.where("date >= '2024-06-01'")
    model = M.make_pipeline(FEATURES, 20, leaf_col="leaf").fit(M.fit_sample(train, ROW_KEY))
    values = M.leaf_values(spark, M.gbt_stage(model), os.path.join(new_folder(), "trees"))
    exact = [(r["round"], r["auc"]) for r in M.auc_by_round(M.round_margins(model, values, valid, ROW_KEY)).collect()]
    bounds = {r: (low, high) for r, low, high in M.auc_bounds(model, values, valid)}
    assert all(bounds[r][0] - 1e-9 <= auc <= bounds[r][1] + 1e-9 for r, auc in exact)
    for patience, most in ((2, 20), (5, 20), (50, 20), (50, 1_000)):
        got, expected = M.choose_round(model, values, valid, ROW_KEY, patience, most), M.stopping_point(exact, patience, most)
        assert got[:2] == expected[:2] and got[2] == pytest.approx(expected[2], abs=1e-12)


def test_later_days_change_no_feature_of_a_fold(spark, sf0001, features):
    quarter = dt.date(2024, 4, 1)
    rows = panel(spark, sf0001)
    changed = rows.withColumn("sales", F.when(F.col("date") >= F.lit(quarter), F.col("sales") * 9 + 5).otherwise(F.col("sales")))
    before, after = (with_earlier_means(build_feature_table(r), sales_by_quarter(r), quarter)
                     .where(F.col("date") < F.lit(quarter)).select(*ROW_KEY, *FEATURES) for r in (rows, changed))
    assert before.count() > 0 and before.exceptAll(after).count() == 0
    means = rows.where(F.col("date") < F.lit(quarter)).groupBy("store_id").agg(F.avg("sales").alias("mean"))
    joined = before.join(means, "store_id")
    assert joined.where(F.abs(F.col("store_mean_item") - F.col("mean")) > 1e-9).count() == 0


def test_walking_forward(spark, sf0001, features):
    totals, out = sales_by_quarter(panel(spark, sf0001, [*ROW_KEY, "sales"])), new_folder()
    report = walk_forward(spark, features, totals, out, max_rounds=3, first_budget=3).orderBy("quarter").collect()
    assert [(r.quarter, r.train_rows) for r in report] == folds(features)
    scored = spark.read.parquet(f"{out}/scored")
    assert set(scored.columns) == {"quarter", *ROW_KEY, "probability", "label"}
    for r in report:
        assert r["rows"] == features.where(F.trunc("date", "quarter") == F.lit(r.quarter)).count()
        assert r.train_rows == features.where(F.col("date") < F.lit(r.quarter)).count()
        assert r.tn + r.fp + r.fn + r.tp == r["rows"] and r.tp + r.fn == r.positives
    short = features.where("date < '2023-12-01'")
    assert walk_forward(spark, short, totals, new_folder(), max_rounds=3).count() == 0


def test_training_job_keeps_models_apart(spark, sf0001):
    few = dict(max_rounds=4, first_budget=4)
    week = {r.split: r for r in jobs.train_stockout_model(spark, sf0001, **few).collect()}
    month = {r.split: r for r in jobs.train_stockout_model(spark, sf0001, horizon=28, **few).collect()}
    forward = {r.split: r for r in jobs.forward_label_model(spark, sf0001, **few).collect()}
    assert week["train"]["rows"] == month["train"]["rows"] == forward["train"]["rows"]
    assert month["train"].positives > week["train"].positives != forward["train"].positives
    folders = {jobs.training_dir(spark, sf0001, **a) for a in (few, {**few, "horizon": 28}, {**few, "mode": "forward"}, {})}
    assert len(folders) == 4
    path = jobs.training_paths(spark, sf0001, **few)["stockout_model"]
    assert M.load_model(spark, path)[1] == list(FEATURES)
    again = jobs.train_stockout_model(spark, sf0001, **few)
    assert {r.split: r for r in again.collect()} == week


def test_further_numeric_columns_become_features(spark, sf0001):
    folder = new_folder()
    rows = read_panel(spark, sf0001).withColumns({"shelf": F.col("item_id") % 7 + 0.5, "note": F.lit("x")})
    columns = ("date", "store_id", "item_id", "price", "shelf", "on_promotion", "is_holiday", "shipments_received", "sales",
               "stock_on_hand", "note")
    write_panel_csv(rows, f"{folder}/csv", columns)
    got = jobs.train_on_panel_csv(spark, f"{folder}/csv", f"{folder}/model", max_rounds=2, first_budget=2).orderBy("position").collect()
    assert [r.feature for r in got] == ["price", "shelf", *FEATURES[1:]]
    assert [r.position for r in got] == list(range(1, 23)) and 0.5 <= got[1].train_mean <= 6.5
    assert len({r.valid_roc_auc for r in got}) == 1


def test_training_without_validation_rows_and_with_own_parameters(features):
    run = M.train_all_rounds(features, rounds=3, params={"maxDepth": 2, "seed": 1})
    gbt = M.gbt_stage(run.model)
    assert (run.best_round, gbt.getNumTrees, gbt.getMaxDepth()) == (3, 3, 2)
    assert gbt.getOrDefault("stepSize") == 0.1 and run.best_valid_auc is None
