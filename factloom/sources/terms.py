"""Term files: one search term per line, taken verbatim (commas inside a term do not split it)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_terms(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the term files under ``path`` as ``term`` and the file they came from."""
    return spark.read.text(path).select(
        F.col("value").alias("term"),
        F.col("_metadata.file_name").alias("list_name"))
