"""Jobs over the tables ``documents``, ``labels``, ``benchmark`` and ``pages`` of a folder.

Each takes ``(spark, base_dir)``, runs one operator over the whole table and returns
a row for each document or page, with long texts and lists given as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.llm import (bpe, decontaminate, licences, quality_model, quality_rules, repeats, secrets, simhash,
                          source_divergence, token_counts, warc)
from factloom.session import scratch_dir
from factloom.sources.tables import read_table


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and all spans as ``kind:start:end``."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    found = secrets.scan_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", *map(number, secrets.FORMS), F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.apply_quality_rules(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "broken_rules")


def remove_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document, how many lie in passages found elsewhere too, and a digest of the rest."""
    return repeats.remove_repeats(read_table(spark, base_dir, "documents"), size=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count of every document, and digests of its packed ids and of the text they decode to."""
    path = vocabulary_path()
    ids = read_table(spark, base_dir, "documents").select("doc_id", bpe.encode_text(F.col("text"), path).alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest document linked to it by three bits or fewer."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"), size=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as web archives in the shared folder and list the records read back from them."""
    folder = scratch_dir(spark, "archives")
    manifest = warc.write_archives(read_table(spark, base_dir, "pages"), folder)
    return warc.read_archives(manifest, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def score_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels of four fifths of them."""
    return quality_model.score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def find_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they share."""
    return decontaminate.find_leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def classify_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence paragraphs of all documents with the family that the trained classifier gives them."""
    return licences.scan_licences(read_table(spark, base_dir, "documents"))


def count_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(read_table(spark, base_dir, "documents").select("doc_id", "text"),
                                     vocabulary_path("byte_bpe_50k.json"))\
        .select("doc_id", "n_bytes", "n_tokens", "over_limit")


def audit_document_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language lie apart in their words, and the words that mark each source."""
    return source_divergence.audit_sources(read_table(spark, base_dir, "documents"))
