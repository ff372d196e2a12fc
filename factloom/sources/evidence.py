"""Saved evidence CSV lines: six quoted fields pmid, predicate, subject, obj, term, timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

EVIDENCE_FIELDS = ("pmid", "predicate", "subject", "obj", "term", "timestamp")

# One CSV field: quoted (with "" for a quote inside) or bare without quotes or commas.
_FIELD = r'"[^"]*(?:""[^"]*)*"|[^",]*'
LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*$"
FIELD_PATTERN = rf",({_FIELD})"  # of a line with a comma put before it, so no match is empty


def unquote(field: Column) -> Column:
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> Column:
    """Field values of a CSV line, or NULL when the line is not valid CSV."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)
    return F.when(line.rlike(LINE_PATTERN), F.transform(raw, unquote))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields and ``reason``: NULL when accepted, else 'width' or 'not_numeric'."""
    fields = split_fields(F.col("line"))
    staged = lines.select("line_id", "file_name", "line", fields.alias("f"))
    width_ok = F.col("f").isNotNull() & (F.size("f") == 6)
    numeric = F.col("f")[0].rlike(r"^[0-9]+$") & F.col("f")[5].rlike(r"^[0-9]+$") \
        & F.col("f")[5].try_cast("bigint").isNotNull()
    reason = F.when(~width_ok | F.col("f").isNull(), "width").when(~numeric, "not_numeric")
    return staged.withColumn("reason", reason)


def accepted(classified: DataFrame) -> DataFrame:
    f = F.col("f")
    return classified.where(F.col("reason").isNull()).select(
        "line_id", f[0].alias("pmid"), f[1].alias("predicate"), f[2].alias("subject"),
        f[3].alias("obj"), f[4].alias("term"), f[5].cast("bigint").alias("timestamp"))


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file_name", "line", "reason")


def parse_evidence_lines(lines: DataFrame) -> DataFrame:
    """Typed evidence rows of the accepted lines; repeated lines each give a row."""
    return accepted(classify_lines(lines))


def read_evidence_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of evidence CSV files, keyed by file and position, ready for ``classify_lines``."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"))
    return raw.select(F.monotonically_increasing_id().alias("line_id"), "file_name", "line")
