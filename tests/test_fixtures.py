"""Small hand-built inputs with expected values derived from the pipeline's rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfsight.operators.labels import FORWARD, rolling_min_stock, stockout_label
from shelfsight.operators.metrics import approx_roc_auc, confusion_counts, metrics_report, with_rates
from shelfsight.operators.quality import stock_flow_breaks, stockout_episodes
from shelfsight.operators.series import lag_features, rolling_features
from shelfsight.operators.split import date_cutoff, split_counts, time_split
from shelfsight.plans.features import build_features, label_and_features
from shelfsight.schema import FEATURES

DAY0 = dt.date(2023, 1, 1)
MINIMAL = "date date, store_id bigint, item_id bigint, sales bigint, stock_on_hand double"


def series(spark, sales, stock, schema=MINIMAL):
    rows = [(DAY0 + dt.timedelta(days=i), 1, 1, s, float(k)) for i, (s, k) in enumerate(zip(sales, stock))]
    return spark.createDataFrame(rows, schema)


def by_date(df, *cols):
    return [tuple(r) for r in df.orderBy("date").select(*cols).collect()]


def test_reference_unit_input_features_and_label(spark):
    # Ten days of one series, sales 0..9 and stock falling evenly from 10 to 0.
    df = series(spark, list(range(10)), [10 - 10 * i / 9 for i in range(10)])
    out = label_and_features(df)
    got = {r["date"]: r for r in out.collect()}
    expected = [  # dayofweek, weekofyear, lag1, lag7, rmean7, rstd7, cover, label
        (6, 52, -1, -1, -1, 0, -1, 0), (0, 1, 0, -1, 0, 0, 8888888.888889, 0),
        (1, 1, 1, -1, 0.5, 0.707107, 15.555524, 0), (2, 1, 2, -1, 1, 1, 6.666660, 0),
        (3, 1, 3, -1, 1.5, 1.290994, 3.703701, 1), (4, 1, 4, -1, 2, 1.581139, 2.222221, 1),
        (5, 1, 5, -1, 2.5, 1.870829, 1.333333, 1), (6, 1, 6, 0, 3, 2.160247, 0.740740, 1),
        (0, 2, 7, 1, 4, 2.160247, 0.277778, 1), (1, 2, 8, 2, 5, 2.160247, 0, 1)]
    for i, exp in enumerate(expected):
        r = got[DAY0 + dt.timedelta(days=i)]
        actual = (r.dayofweek, r.weekofyear, r.sales_lag_1, r.sales_lag_7, r.sales_rmean_7,
                  r.sales_rstd_7, r.days_of_cover, r.label)
        assert actual == pytest.approx(exp, abs=1e-6), (i, actual, exp)
        assert (r.month, r.sales_lag_14, r.store_item_mean, r.store_mean_item) == (1, -1, 4.5, 4.5)
    assert [c for c in out.columns if c not in ("date", "store_id", "item_id", "label")][-15:] == \
        list(FEATURES[6:])


def test_label_direction_coded_and_forward(spark):
    stock = [0, 9, 9, 9, 9, 9, 9, 9, 9, 0, 9, 9]
    df = series(spark, [2] * 12, stock)
    assert [r[0] for r in by_date(stockout_label(df), "label")] == [0] * 8 + [1] * 4
    assert [r[0] for r in by_date(stockout_label(df, mode=FORWARD), "label")] == \
        [0, 0, 1, 1, 1, 1, 1, 1, 1, 0, 0, 0]
    one = series(spark, [5], [0])
    assert stockout_label(one).first().label == 0
    assert stockout_label(one, mode=FORWARD).first().label == 0


def test_label_names_missing_columns(spark):
    df = series(spark, [1, 2], [3, 4]).drop("sales")
    with pytest.raises(ValueError, match="sales"):
        stockout_label(df)


def test_rolling_min_never_sees_first_stock(spark):
    df = series(spark, [2] * 4, [0, 5, 6, 7])
    assert [r[0] for r in by_date(rolling_min_stock(df, horizon=7), "future_stock_min")] == \
        [5, 5, 5, 5]


@pytest.mark.parametrize("missing", ["null", "nan"])
def test_missing_sales_in_lags_and_windows(spark, missing):
    value = None if missing == "null" else float("nan")
    rows = [(DAY0 + dt.timedelta(days=d), 1, 1, s) for d, s in
            zip([0, 1, 3, 4, 9], [2.0, value, 4.0, 6.0, 8.0])]  # calendar gaps on purpose
    df = spark.createDataFrame(rows, "date date, store_id bigint, item_id bigint, sales double")
    out = rolling_features(lag_features(df, lags=(1,)), windows=(3,))
    got = by_date(out, "sales_lag_1", "sales_rmean_3", "sales_rstd_3")
    assert [g[0] for g in got] == [None, 2, None, 4, 6]
    assert [g[1] for g in got] == [None, 2, 2, 3, 5]
    assert [g[2] for g in got] == pytest.approx([0, 0, 0, 1.414214, 1.414214], abs=1e-6)


def test_stockout_episodes_and_flow_breaks(spark):
    # Days 0-6 of one series without day 4: an unknown count ends a run, a calendar gap does not.
    days, stock = [0, 1, 2, 3, 5, 6], [0, None, 0, -1, 0, 4]
    rows = [(DAY0 + dt.timedelta(days=d), 1, 1, 5 if d == 6 else 0, 0, s) for d, s in zip(days, stock)]
    df = spark.createDataFrame(rows, "date date, store_id bigint, item_id bigint, shipments_received bigint, "
                                     "sales bigint, stock_on_hand bigint")
    runs = sorted((r.start_date.day, r.end_date.day, r.rows) for r in stockout_episodes(df).collect())
    assert runs == [(1, 1, 1), (3, 6, 3)]
    breaks = sorted((r.date.day, r.discrepancy, r.gap_days) for r in stock_flow_breaks(df).collect())
    assert breaks == [(4, -1, 1), (6, 1, 2), (7, -1, 1)]


def scores(spark, ps, labels, run="r"):
    return spark.createDataFrame([(run, p, y) for p, y in zip(ps, labels)], "run_name string, p double, label int")


def test_metrics_with_tie_and_threshold_score(spark):
    df = scores(spark, [0.9, 0.8, 0.8, 0.5, 0.3, 0.1], [1, 0, 1, 1, 0, 0])
    r = metrics_report(df, groups=["run_name"]).first()
    assert (r.roc_auc, r.pr_auc, r.precision, r.recall, r.f1) == pytest.approx(
        (0.833333, 0.805556, 0.75, 1.0, 0.857143), abs=1e-6)
    assert (r.tn, r.fp, r.fn, r.tp, r.rows, r.positives) == (2, 1, 0, 3, 6, 3)
    approx = approx_roc_auc(df, groups=["run_name"]).first()
    assert approx.roc_auc == pytest.approx(0.833333, abs=1e-6)


def test_metrics_with_one_class(spark):
    df = scores(spark, [0.2, 0.7, 0.4], [0, 0, 0])
    r = metrics_report(df, groups=["run_name"]).first()
    assert r.roc_auc is None and r.pr_auc is None
    assert (r.tn, r.fp, r.fn, r.tp, r.precision, r.recall, r.f1) == (2, 1, 0, 0, 0.0, 0.0, 0.0)
    counts = with_rates(confusion_counts(df, groups=["run_name"])).first()
    assert (counts.tn, counts.fp, counts.f1) == (2, 1, 0.0)


def test_time_split_on_default_grid(spark):
    # 365 days x 10 stores x 50 items: the 0.80 row quantile is at 2023-10-19 04:48.
    days = spark.range(365).select(F.date_add(F.lit(DAY0), F.col("id").cast("int")).alias("date"))
    keys = spark.range(500).select((F.col("id") % 10).alias("store_id"), (F.col("id") / 10).cast("bigint").alias("item_id"))
    grid = days.crossJoin(keys)
    cutoff = date_cutoff(grid).first()
    assert cutoff.cutoff == dt.datetime(2023, 10, 19, 4, 48) and cutoff.rows == 182_500
    counts = {r.split: r.rows for r in split_counts(time_split(grid)).collect()}
    assert counts == {"train": 146_000, "valid": 36_500}
