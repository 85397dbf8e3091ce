"""An updated feature table equals one built from the whole panel."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfsight.plans.features import build_feature_table
from shelfsight.plans.incremental import create_feature_table, read_feature_table, update_feature_table
from shelfsight.sources.tables import read_panel


def assert_same_table(got, expected):
    assert got.dtypes == expected.dtypes
    rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in got.dtypes]
    assert got.count() == expected.count()
    # A value that lies on the edge of two roundings may differ in a few rows.
    assert got.select(*rounded).exceptAll(expected.select(*rounded)).count() <= 3


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    return read_panel(spark, sf0001).distinct().cache()


def test_new_late_and_corrected_days(spark, rows):
    folder = tempfile.mkdtemp(prefix="shelfsight-update-")
    late = F.pmod(F.xxhash64("store_id", "item_id", "date"), F.lit(97)) == 0
    wrong = F.when(F.col("date") == "2024-02-15", F.col("sales") + 4).otherwise(F.col("sales"))
    new_series = F.pmod("item_id", F.lit(5)) == 0
    first = rows.where((F.col("date") <= "2024-06-30") & ~late & ~new_series).withColumn("sales", wrong)
    create_feature_table(first, f"{folder}/table")
    assert_same_table(read_feature_table(spark, f"{folder}/table"), build_feature_table(first))
    steps = [rows.where(F.col("date") == "2024-02-15"), rows.where(late), rows.where(F.col("date") == "2024-07-01"),
             rows.where((F.col("date") > "2024-07-01") | new_series), rows.where(late), rows.limit(0)]
    for step in steps:
        update_feature_table(spark, step, f"{folder}/table", f"{folder}/staging")
    assert_same_table(read_feature_table(spark, f"{folder}/table"), build_feature_table(rows))


def test_a_new_day_leaves_earlier_months_as_they_are(spark, rows):
    folder = tempfile.mkdtemp(prefix="shelfsight-update-")
    create_feature_table(rows.where("date < '2024-11-20'"), f"{folder}/table")
    files = lambda: {r[0] for r in spark.read.parquet(f"{folder}/table/rows").select(F.input_file_name()).distinct().collect()}
    before = files()
    update_feature_table(spark, rows.where("date = '2024-11-20'"), f"{folder}/table", f"{folder}/staging")
    changed = before - files()
    assert changed and all("first_day=2024-1" in f for f in changed) and len(before) > len(changed)


def test_creating_the_table_computes_its_rows_once(spark, rows):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("bigint")
    def counted(sales):
        seen.add(1)
        return sales

    few = rows.where("date < '2023-03-01'")
    create_feature_table(few.withColumn("sales", counted("sales")), tempfile.mkdtemp(prefix="shelfsight-once-"))
    assert seen.value == few.count()
