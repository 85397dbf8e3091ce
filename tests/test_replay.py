"""Deliveries by the reorder rule, panels from wide sales, prices as of a day, sent feature values, refitting."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfsight.jobs.common import ROW_KEY
from shelfsight.operators.drift import medians, sent_against_known
from shelfsight.operators.replay import replay_reorder_rule
from shelfsight.plans import model as M
from shelfsight.plans.features import build_feature_table
from shelfsight.plans.retrain import retrain_and_compare
from shelfsight.schema import FEATURES, PANEL_COLUMNS
from shelfsight.sources.tables import read_panel
from shelfsight.sources.wide_sales import panel_from_wide_sales

DAY = dt.date(2024, 1, 1)  # a Monday


def simulate(demand: list[int], opening: int, base: float) -> list[tuple[int, int, int]]:
    """(received, sold, stock after) per row."""
    stock, low, out = opening, 0, []
    for wanted in demand:
        low += stock < 2 * base
        received = 0
        if low == 4:
            low, received = 0, int(10 * base) + int(5 * base)
        sold = min(stock + received, wanted)
        stock += received - sold
        out.append((received, sold, stock))
    return out


def test_deliveries_follow_the_rule(spark):
    r = random.Random(3)
    series = {0: ([1] * 6, 1, 1.0), 1: ([0, 0, 0, 0, 0], 0, 0.0), 2: ([3, 0, 2, 9, 9], 0, 0.04)}
    series |= {i: ([r.randrange(12) for _ in range(80)], r.randrange(40), r.uniform(0, 8)) for i in range(3, 30)}
    rows = [(1, i, DAY + dt.timedelta(d), n or None, o, b) for i, (ns, o, b) in series.items() for d, n in enumerate(ns)]
    r.shuffle(rows)
    table = spark.createDataFrame(rows, "store_id long, item_id long, date date, demand long, opening long, base_demand double")
    got = {i: [] for i in series}
    for row in replay_reorder_rule(table).orderBy("item_id", "date").collect():
        got[row.item_id].append((row.receipts, row.sales, row.stock_on_hand))
    assert got == {i: simulate(*s) for i, s in series.items()}
    assert [x[0] for x in got[0]] == [0, 0, 0, 15, 0, 0] and got[0][-1][2] == 12


def test_panel_from_wide_sales(spark):
    wide = spark.createDataFrame([(1, 7, 4, None, 2, 0), (1, 8, None, None, None, None)],
                                 "store_id long, item_id long, d_2 int, d_1 int, d_3 int, d_4 int")
    prices = spark.createDataFrame([(1, 7, DAY, 2.5)], "store_id long, item_id long, week date, price double")
    got = panel_from_wide_sales(wide, prices, DAY + dt.timedelta(4)).orderBy("date")
    assert got.columns == list(PANEL_COLUMNS)
    # Sales start on Saturday; the price of the next week is unknown.
    assert [tuple(r)[3:] for r in got.collect()] == [
        (2.5, None, 0, 0, 4, 16), (2.5, None, 1, 0, 2, 14), (None, None, 0, 0, 0, 14)]
    with pytest.raises(ValueError):
        panel_from_wide_sales(wide.select("store_id", "item_id"), prices, DAY)


def test_medians_of_small_and_large_groups(spark):
    r = random.Random(5)
    groups = {0: [3.0], 1: [1.0, 2.0], 2: [r.random() for _ in range(30_001)],
              3: [float(r.randrange(3)) for _ in range(20_000)], 4: [0.0] * 10_000 + [1.0] * 10_000}
    rows = [(g, v) for g, vs in groups.items() for v in vs] + [(0, None), (9, None)]
    got = medians(spark.createDataFrame(rows, "g int, v double"), ["g"], "v").collect()
    assert {x.g: x["median"] for x in got} == {g: statistics.median(vs) for g, vs in groups.items()}


def test_sent_values_against_the_panel(spark):
    sent = spark.createDataFrame(
        [(DAY, 1, 1, DAY, 2.0), (DAY, 1, 1, DAY, 5.0), (DAY, 1, 2, DAY, 1.0), (DAY, 1, 3, DAY, 1.0),
         (DAY, 1, 1, None, 1.0), (DAY, 1, 1, DAY, None)],
        "month date, store_id long, item_id long, day date, price double")
    table = spark.createDataFrame([(1, 1, DAY, 4.0), (1, 2, DAY, -1.0)], "store_id long, item_id long, date date, price double")
    assert [tuple(r) for r in sent_against_known(sent, table, ["price"]).collect()] == [
        (DAY, "price", 5, 2, 3.5, 4.0, 1.5)]


def test_refitted_model_must_not_be_worse(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="shelfsight-retrain-")
    build_feature_table(read_panel(spark, sf0001)).write.parquet(f"{folder}/features")
    table = spark.read.parquet(f"{folder}/features")
    constant = table.withColumn("label", (F.col("dayofweek") == 6).cast("int"))
    poor = M.make_pipeline(FEATURES, 3).fit(M.fit_sample(constant, ROW_KEY))
    got = {r.model: r for r in retrain_and_compare(spark, poor, table, f"{folder}/serving").collect()}
    last = table.agg(F.max("date")).first()[0]
    start = last - dt.timedelta(27)
    assert got["new"].train_rows == table.where(F.col("date") < start).count()
    assert got["new"].test_rows == got["current"].test_rows == table.where(F.col("date") >= start).count()
    assert got["new"].serves and not got["current"].serves and got["new"].pr_auc > got["current"].pr_auc
    served, features = M.load_model(spark, f"{folder}/serving")
    assert features == list(FEATURES) and M.gbt_stage(served).getNumTrees == 3
