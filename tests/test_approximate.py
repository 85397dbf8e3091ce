"""Approximate jobs stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfsight.jobs import backtest, panel, split
from shelfsight.jobs.common import ROW_KEY
from shelfsight.jobs.common import panel as panel_rows


def test_approx_roc_auc_within_bound(spark, sf001):
    exact = {r.run_name: r.roc_auc for r in backtest.roc_auc(spark, sf001).collect()}
    for r in backtest.approx_roc_auc(spark, sf001).collect():
        if exact[r.run_name] is None:
            assert r.roc_auc is None
        else:
            assert abs(r.roc_auc - exact[r.run_name]) <= 0.005


def test_approx_series_count_within_bound(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/stock_daily.parquet")
    exact = {r.store_id: r.n for r in raw.groupBy("store_id").agg(F.countDistinct("item_id").alias("n")).collect()}
    for r in panel.approx_series_count(spark, sf001).collect():
        assert abs(r.items - exact[r.store_id]) <= 0.05 * exact[r.store_id]


def test_approx_date_cutoff_rank_bounds(spark, sf001):
    r = split.approx_date_cutoff(spark, sf001).first()
    rows = panel_rows(spark, sf001, ROW_KEY)
    before = rows.where(F.col("date") < F.lit(r.cutoff)).count()
    upto = rows.where(F.col("date") <= F.lit(r.cutoff)).count()
    assert before <= 0.81 * r.rows and upto >= 0.79 * r.rows


def test_approx_cover_quantiles_ordered(spark, sf001):
    for r in panel.approx_cover_quantiles(spark, sf001).collect():
        assert r.q50 <= r.q90 <= r.q99 and r.rows > 0
