"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps.
``run`` writes every stage's result to the shared folder and reads it back, so
a lost executor never costs a finished stage.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm.jobs import MIXTURE, tokenizer_file, with_topic_and_weight
from shelfsight.llm.line_dedup import drop_repeated_lines
from shelfsight.llm.mixing import mix_documents
from shelfsight.llm.packing import pack_documents
from shelfsight.llm.quality import judge_documents, train_line_model
from shelfsight.llm.similar_documents import similar_documents
from shelfsight.llm.storage import save
from shelfsight.operators.joins import attach
from shelfsight.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Rows that Spark hands to Python at once.  Its default suits numbers, not whole
# texts: each worker and the JVM beside it hold several copies of a batch.
BATCH_ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage`` with the session's batches cut to ``BATCH_ROWS``, unless they are smaller.

    A stage's result is worked out after it returns, so the setting stays.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
            spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
        return stage(spark, docs, tables_dir)

    return run_stage


@in_small_batches
def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, null and empty texts among them.

    Rows without a doc_id are judged too; they only can't train the line model.
    """
    model = train_line_model(docs, read_table(spark, tables_dir, "labels"))
    return judge_documents(docs, model).where("kept").select(*COLUMNS)


@in_small_batches
def line_deduplication(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out repeated passages.  A document goes only where this leaves it without words."""
    return (drop_repeated_lines(docs)
            .where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
            .selectExpr("doc_id", "text", "lang", "source",
                        "if(n_removed = 0, n_chars, cast(length(text) as bigint)) as n_chars"))


@in_small_batches
def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones: that with the smallest doc_id.

    Documents without a doc_id are in no group and stay.  Different texts with the
    same doc_id are documents of their own, and one row of equal ones stays.
    """
    repeated = save(docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("rows"))
                    .where("rows > 1").select("doc_id", F.lit(True).alias("repeated")), "repeated-ids")
    rows = docs.withColumn("row_id", F.col("doc_id"))
    if not repeated.isEmpty():
        own = attach(docs, repeated, ["doc_id"], "inner").drop("repeated").dropDuplicates(["doc_id", "text"])
        others = attach(rows, repeated, ["doc_id"], "left_anti")
        rows = save(others.unionByName(own.withColumn("row_id", F.xxhash64("doc_id", "text"))), "single-rows")
    found = similar_documents(rows.select(F.col("row_id").alias("doc_id"), "text"))
    copies = found.where("doc_id <> component_id").select(F.col("doc_id").alias("row_id"))
    return rows.join(copies, "row_id", "left_anti").select(*COLUMNS)


def source_mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Sample documents so that the largest sources and languages give way a little.

    A null source or language is a value like any other.
    """
    return mix_documents(save(with_topic_and_weight(docs), "documents-to-mix"), MIXTURE).select(*COLUMNS)


@in_small_batches
def sequence_packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every remaining document in sequences of 2,048 tokens.

    A null or empty text still has its closing token; an empty table gives no rows.
    """
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line deduplication", line_deduplication),
    ("near duplicates", near_duplicates),
    ("source mixture", source_mixture),
    ("sequence packing", sequence_packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
