"""Tables that an operator writes on its way, in the cluster's shared folder."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfsight.session import shared_dir


def new_dir(spark: SparkSession, name: str) -> str:
    """A path that nothing else uses, below the session's ``spark.checkpoint.dir``."""
    return f"{shared_dir(spark)}/llm/{name}-{uuid4().hex}"


def save(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` and read it back: later steps neither recompute it nor lose it
    with an executor."""
    path = new_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
