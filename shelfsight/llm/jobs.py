"""One function per corpus job: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfsight.llm import (chat, exact_topk, line_dedup, mixing, packing, quality, sharding,
                             web_archives)
from shelfsight.llm.hard_negatives import hard_negatives, labelled_vectors
from shelfsight.llm.periodic_runs import periodic_runs
from shelfsight.llm.similar_documents import similar_documents
from shelfsight.llm.simhash import fingerprint_groups
from shelfsight.llm.storage import new_dir, save
from shelfsight.llm.token_counts import token_counts
from shelfsight.sources.tables import read_table

CONTEXT_TOKENS = 1_024
SHARDS = 40
# Powers that today's shares of sources and languages are raised to: the largest
# ones give way a little.  Topics keep their shares.
MIXTURE = {"source": 0.85, "lang": 0.9, "topic": 1.0}


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str, cache_dir: str | None = None) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds the context.

    Give the ``cache_dir`` of an earlier run to encode only texts that are new.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counts = token_counts(docs, tokenizer_file("byte_bpe_50k.json"), cache_dir or new_dir(spark, "token-cache"))
    return counts.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                         "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and report what their transcripts and loss masks say."""
    return chat.read_back(chat.format_conversations(turns))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner-product neighbours of every fiftieth embedding."""
    vectors = exact_topk.integer_vectors(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return exact_topk.exact_topk(vectors, vectors.where("id % 50 = 0"), k=5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for each document, by a line model fitted on the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    model = quality.train_line_model(docs, read_table(spark, tables_dir, "labels"))
    return quality.judge_documents(docs.select("doc_id", "text"), model).drop("text")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of equal row counts with the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"))
    return (sharding.interleave(rows, "source", ["doc_id", "size", "text_crc32"], SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "source"))


def line_deduplication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one holds already."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def with_topic_and_weight(docs: DataFrame) -> DataFrame:
    """Add ``topic`` and ``weight``, the number of words, as mixing expects them."""
    return docs.withColumns({"topic": mixing.topic_of(F.col("text")),
                             "weight": F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))})


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents sampled to a flatter mixture of sources and languages.

    A digest stands for each text, so that topics and words are found in one pass.
    """
    docs = with_topic_and_weight(read_table(spark, tables_dir, "documents"))
    docs = save(docs.withColumn("text", F.xxhash64("text")), "documents-to-mix")
    return mixing.mix_documents(docs, MIXTURE).drop("text")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return similar_documents(read_table(spark, tables_dir, "documents"))


def archived_pages(spark: SparkSession, arc_dir: str) -> DataFrame:
    """Convert the ARC files of a crawl to WARC and report the record of each page.

    Pages are told apart by the HTTP header ``X-Page-Id``.
    """
    warc_dir = new_dir(spark, "warc")
    web_archives.convert_arc(spark, arc_dir, warc_dir, "X-Page-Id")
    return web_archives.read_warc(spark, warc_dir, "X-Page-Id").select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of periodic runs, the one with most repeats, and digests
    of all runs and of the text with each run cut to its first period."""
    runs = periodic_runs(docs).select(
        "doc_id", "runs", F.sha2("collapsed", 256).alias("collapsed_sha256"))

    def by_repeats(a, b):
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(left != right, F.when(left > right, -1).otherwise(1))
                .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                .otherwise(F.signum(a["period"] - b["period"]).cast("int")))

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (runs.withColumn("best", F.get(F.array_sort("runs", by_repeats), F.lit(0)))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
                    F.expr("1000 * best.length div best.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), "collapsed_sha256"))


def similar_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's 64-bit fingerprint and the group it belongs to by small differences."""
    found = fingerprint_groups(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth embedding, for each of its five nearest positives."""
    vectors = labelled_vectors(embeddings, "vec_id", "embedding", "label")
    return hard_negatives(vectors, vectors.where("id % 100 = 0"))
