"""Typed scans of the named Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables of an article-mining run, as stored side by side in one folder.
TABLES = (
    "terms", "lexicon", "article_records", "sentence_trees", "search_responses",
    "search_hits", "stored_abstracts", "stored_links", "key_changes", "chat_log",
    "evidence_lines",
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a table scan over the default parallelism when it yields fewer partitions.

    For CPU-heavy row work (XML parsing, tree leaves) on an input of few large
    files. A big input already splits into many partitions and is left as it is,
    so no shuffle is added at scale. Apply it to scans only: counting the
    partitions of a plan that contains a shuffle would run that shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
