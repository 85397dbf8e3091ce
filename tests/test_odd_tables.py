"""Jobs on the small tables with nulls, repeated rows and repeated keys keep their laws."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from shelfsight.jobs import backtest, panel, requests, split


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_labels_and_counts(spark, odd):
    keys = panel.stockout_label(spark, odd)
    assert keys.where(F.col("label").isNull()).count() == 0
    distinct = spark.read.parquet(f"{odd}/stock_daily.parquet").select("store_id", "item_id", "date").distinct().count()
    assert keys.count() == distinct
    counts = {r.split: r.rows for r in split.split_counts(spark, odd).collect()}
    assert counts["train"] + counts["valid"] == distinct
    rates = [r.positives for r in panel.label_rate_by_horizon(spark, odd).orderBy("horizon").collect()]
    assert rates == sorted(rates)


def test_quality_report_laws(spark, odd):
    raw = spark.read.parquet(f"{odd}/stock_daily.parquet")
    report = panel.panel_quality_report(spark, odd)
    totals = report.agg(F.sum("input_rows"), F.sum("repeated_rows")).first()
    assert totals[0] == raw.count()
    assert totals[0] - totals[1] == raw.select("store_id", "item_id", "date").distinct().count()
    dups = panel.duplicate_panel_rows(spark, odd)
    assert dups.where(F.col("copies") < 2).count() == 0


def test_request_report_laws(spark, odd):
    report = requests.request_validation_report(spark, odd).collect()
    total = spark.read.parquet(f"{odd}/score_requests.parquet").count()
    assert sum(r.rows for r in report) == total
    assert sum(r.share for r in report) == pytest.approx(1.0)


def test_backtest_laws(spark, odd):
    report = backtest.holdout_metrics_report(spark, odd).collect()
    for r in report:
        assert r.tn + r.fp + r.fn + r.tp == r.rows and r.tp + r.fn == r.positives
    stores = backtest.metrics_by_store(spark, odd).groupBy("run_name").agg(F.sum("tp").alias("tp"))
    assert {r.run_name: r.tp for r in stores.collect()} == {r.run_name: r.tp for r in report}
