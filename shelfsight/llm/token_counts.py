"""Token counts of whole texts, kept in a cache of content digests.

A text is known by the SHA-256 of its content and the digest of the tokenizer
file.  Counts already in the cache are joined on; only the distinct texts that
miss are encoded, and their counts are appended for the next run.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import tokenizers
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm.wordtokens import word_tokens

CACHE_SCHEMA = "content binary, n_tokens long, tokenizer string"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file and of the library release that reads it."""
    with open(path, "rb") as f:
        return hashlib.sha256(f.read() + tokenizers.__version__.encode()).hexdigest()[:32]


def content_digest(text: str = "text"):
    """Digest of the normalised content.  Byte-level counts depend on every
    character, so the only rule is that a null text is an empty one."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def read_cache(spark: SparkSession, cache_dir: str, version: str) -> DataFrame:
    """Counts stored for one tokenizer version, one row per content digest."""
    try:
        cache = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException:  # no run has written to it yet
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    return (cache.where(F.col("tokenizer") == version)
            .groupBy("content").agg(F.max("n_tokens").alias("n_tokens")))


def encode_misses(docs: DataFrame, tokenizer_path: str, cache_dir: str, text: str = "text") -> None:
    """Encode the distinct texts that the cache lacks and append their counts.

    Copies collapse before the shuffle, so a text that fills a third of the
    table costs one encoding.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = word_tokens(tokenizer_path)
        try:
            for batch in batches:
                yield pd.DataFrame({"content": batch["content"],
                                    "n_tokens": [len(table.ids(t)) // 4 for t in batch["body"]]})
        finally:
            table.forget()

    version = tokenizer_version(tokenizer_path)
    distinct = (docs.select(content_digest(text).alias("content"),
                            F.coalesce(F.col(text), F.lit("")).alias("body"))
                .groupBy("content").agg(F.first("body").alias("body")))
    misses = distinct.join(read_cache(docs.sparkSession, cache_dir, version), "content", "left_anti")
    (misses.mapInPandas(count, "content binary, n_tokens long")
     .withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache_dir))


def token_counts(docs: DataFrame, tokenizer_path: str, cache_dir: str,
                 text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the length of the whole text in tokens.

    Begin and end tokens are not added.  A null text counts as empty and has 0
    tokens; repeated rows each get their count; an empty table gives an empty
    result.  A column ``n_tokens`` that ``docs`` already has is replaced.
    Use the same ``cache_dir`` again to encode only what is new.
    """
    encode_misses(docs, tokenizer_path, cache_dir, text)
    counts = read_cache(docs.sparkSession, cache_dir, tokenizer_version(tokenizer_path))
    kept = [c for c in docs.columns if c != "n_tokens"]
    left = docs.select(*kept, content_digest(text).alias("_content"))
    right = counts.select(F.col("content").alias("_content"), "n_tokens")
    return left.join(right, "_content", "left").select(*kept, "n_tokens")
