"""Prepare a corpus of documents for training, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it keeps or
has changed; the last one adds the token ids. ``run`` applies all of them to the table
``documents``, writing each result before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm import bpe, decontaminate, quality_rules, secrets, simhash
from factloom.llm.jobs import vocabulary_path
from factloom.session import staged
from factloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject. Rows that repeat an id share one verdict: all must pass."""
    judged = quality_rules.apply_quality_rules(docs, read_table(spark, base_dir, "labels"))
    good = judged.groupBy("doc_id").agg(F.min("kept").alias("kept")).where("kept").select(F.col("doc_id").alias("_good"))
    return docs.join(good, F.col("doc_id").eqNullSafe(F.col("_good")), "left_semi")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs, size=3, radius=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = decontaminate.find_leaks(docs, read_table(spark, base_dir, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("_leak")), "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark and bring ``n_chars`` up to date."""
    found = secrets.scan_secrets(docs)
    text = F.when(F.size("secrets") > 0, secrets.redact(F.col("text"), F.col("secrets"))).otherwise(F.col("text"))
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the packed token ids of each text and their number."""
    return docs.withColumn("token_ids", bpe.encode_text(F.col("text"), vocabulary_path())) \
        .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
