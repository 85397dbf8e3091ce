"""Model laws on a small panel: early stopping rule, exact kept prefix, persistence, quality."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfsight.operators.metrics import exact_roc_auc, ranking_metrics
from shelfsight.plans import model as M
from shelfsight.plans.features import build_feature_table
from shelfsight.plans.training import with_split
from shelfsight.schema import FEATURES
from shelfsight.sources.tables import read_panel

IDS = ["store_id", "item_id", "date"]


@pytest.fixture(scope="module")
def splits(spark, sf0001):
    table = with_split(build_feature_table(read_panel(spark, sf0001))).cache()
    return (table.where(F.col("split") == "train").drop("split"),
            table.where(F.col("split") == "valid").drop("split"))


def test_stopping_point_rule():
    curve = [(1, 0.5), (2, 0.7), (3, 0.7), (4, 0.6), (5, 0.65), (6, 0.69)]
    assert M.stopping_point(curve, patience=3, max_rounds=10) == (5, 2, 0.7)
    assert M.stopping_point(curve, patience=10, max_rounds=6) == (6, 2, 0.7)
    assert M.stopping_point(curve[:3], patience=5, max_rounds=10) == (None, 2, 0.7)


def test_early_stopping_keeps_the_best_prefix(spark, splits):
    train, valid = splits
    work = tempfile.mkdtemp(prefix="shelfsight-model-")
    run = M.train_with_early_stopping(spark, train, valid, work, os.path.join(work, "curve"),
                                      max_rounds=24, patience=4, first_budget=8, curve_every=4)
    assert run.best_round <= run.rounds_trained <= 24
    assert run.rounds_trained == 24 or run.rounds_trained == run.best_round + 4
    assert M.gbt_stage(run.model).getNumTrees == run.best_round
    scored = M.probability(run.model, valid)
    auc = ranking_metrics(scored, score="probability", threshold=None).first().roc_auc
    assert auc == pytest.approx(run.best_valid_auc, abs=1e-12)
    curve = run.curve.orderBy("round").collect()
    assert [r.round for r in curve] == list(range(4, run.rounds_trained + 1, 4))
    assert all(r.valid_auc <= run.best_valid_auc + 1e-12 for r in curve)


def test_save_load_scores_identically_and_missing_model_fails(spark, splits):
    train, valid = splits
    model = M.make_pipeline(FEATURES, 5).fit(train)
    path = os.path.join(tempfile.mkdtemp(prefix="shelfsight-save-"), "model")
    M.save_model(spark, model, path)
    reloaded, features = M.load_model(spark, path)
    assert features == list(FEATURES)
    a = M.probability(model, valid, "a")
    both = M.probability(reloaded, a, "b")
    assert both.agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0] == 0.0
    cut = M.first_rounds(model, 3)
    M.save_model(spark, cut, path + "3")
    refitted = M.probability(M.make_pipeline(FEATURES, 3).fit(train), valid, "a")
    again = M.probability(M.load_model(spark, path + "3")[0], refitted, "b")
    assert again.agg(F.max(F.abs(F.col("a") - F.col("b")))).first()[0] == 0.0
    with pytest.raises(FileNotFoundError):
        M.load_model(spark, os.path.join(os.path.dirname(path), "absent"))


def test_model_beats_the_cover_score(spark, splits):
    train, valid = splits
    model = M.make_pipeline(FEATURES, 30).fit(train)
    scored = M.probability(model, valid).withColumn(
        "cover_score", 1 / (1 + F.greatest(F.col("days_of_cover"), F.lit(0.0))))
    model_auc = ranking_metrics(scored, score="probability", threshold=None).first().roc_auc
    cover_auc = ranking_metrics(scored, score="cover_score", threshold=None).first().roc_auc
    assert model_auc >= cover_auc - 0.01


def test_scores_of_every_round_need_no_shuffle_and_equal_the_cut_model(spark, splits):
    train, valid = splits
    model = M.make_pipeline(FEATURES, 6).fit(train)
    trees = M.leaf_values(spark, M.gbt_stage(model), os.path.join(tempfile.mkdtemp(prefix="shelfsight-trees-"), "trees"))
    stored = os.path.join(tempfile.mkdtemp(prefix="shelfsight-valid-"), "rows")
    valid.write.parquet(stored)
    rows = spark.read.parquet(stored)
    margins = M.round_margins(model, trees, rows, IDS, [2, 6])
    assert "Exchange" not in margins._jdf.queryExecution().executedPlan().toString()
    assert margins.count() == 2 * rows.count()
    for kept in (2, 6):
        scored = M.probability(M.first_rounds(model, kept), rows)
        both = scored.join(margins.where(F.col("round") == kept).drop("label"), IDS)
        assert both.agg(F.max(F.abs(F.col("probability") - 1 / (1 + F.exp(-2 * F.col("margin")))))).first()[0] < 1e-12


def test_area_alone_equals_the_one_of_the_full_report(spark):
    rows = [(g, (i * 37 % 50) / 50, int(i % 7 < 2 and g < 2)) for g in range(3) for i in range(300)]
    table = spark.createDataFrame(rows, "g int, p double, label int")
    expected = {r.g: r.roc_auc for r in ranking_metrics(table, groups=["g"], threshold=None).collect()}
    got = {r.g: r.roc_auc for r in exact_roc_auc(table, groups=["g"]).collect()}
    assert got.keys() == expected.keys() and got[2] is None and expected[2] is None
    assert all(got[g] == pytest.approx(expected[g], abs=1e-12) for g in (0, 1))


def test_leaf_sets_score_like_steps_from_split_to_split():
    rng = np.random.default_rng(5)
    feature, threshold = np.append(0, rng.integers(0, 4, 40)), np.append(np.inf, rng.integers(0, 9, 40) / 2)
    for leaves in (2, 8, 32):
        trees = M.Trees(feature, threshold, rng.integers(0, 41, (7, leaves)), rng.normal(size=(7, leaves)))
        rows = pd.DataFrame(rng.integers(-1, 11, (5_000, 4)) / 2)
        by_steps = np.cumsum(trees._by_steps(rows.to_numpy().T), axis=1)
        assert np.array_equal(np.concatenate(list(trees.margins(rows))), by_steps)


def test_exact_areas_send_no_row_per_scored_row(spark, splits):
    train, valid = splits
    model = M.make_pipeline(FEATURES, 6).fit(train)
    trees = M.leaf_values(spark, M.gbt_stage(model), os.path.join(tempfile.mkdtemp(prefix="shelfsight-trees-"), "trees"))
    expected = {r["round"]: r.auc for r in M.auc_by_round(M.round_margins(model, trees, valid, IDS)).collect()}
    areas = M.exact_aucs(model, trees, valid, [2, 6])
    assert "ArrowEvalPython" not in areas._jdf.queryExecution().executedPlan().toString()
    assert {r["round"]: r.auc for r in areas.collect()} == pytest.approx({r: expected[r] for r in (2, 6)}, abs=1e-12)
