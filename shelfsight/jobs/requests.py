"""Jobs on the scoring-request feed: parsing, alignment and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfsight.operators import requests as R
from shelfsight.schema import FEATURES, REQUEST_OPTIONAL_NUMBERS
from shelfsight.sources.tables import read_requests


def parse_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every request typed and validated, invalid ones flagged with a reason."""
    return R.parse_requests(read_requests(spark, tables_dir))


def align_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid requests projected onto the model's 21 features, -1 where absent."""
    valid = R.parse_requests(read_requests(spark, tables_dir)).where("valid")
    return R.align_features(valid, FEATURES)


def request_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request counts by validation outcome ('valid' or the failing field)."""
    parsed = R.parse_requests(read_requests(spark, tables_dir))
    outcome = F.when(F.col("valid"), F.lit("valid")).otherwise(F.col("reason")).alias("outcome")
    counts = parsed.groupBy(outcome).agg(F.count(F.lit(1)).alias("rows"),
                                         F.countDistinct("request_id").alias("request_ids"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.withColumn("share", F.col("rows") / total)


def request_feature_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store, how many valid requests supply each optional feature."""
    parsed = R.parse_requests(read_requests(spark, tables_dir), keep_flags=True).where("valid")
    return parsed.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("requests"),
        *[F.count(n).alias(f"with_{n}") for n in REQUEST_OPTIONAL_NUMBERS],
        F.count_if("has_on_promotion").alias("with_on_promotion"))
