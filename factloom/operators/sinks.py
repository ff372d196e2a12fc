"""Batch sinks of evidence rows: CSV and JSON feeds, the review outbox and the audit table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.functions.text import DEFAULT_ALLOWED_PREDICATES, review_message
from factloom.operators.evidence import json_value
from factloom.sources.evidence import EVIDENCE_FIELDS


def write_evidence_csv(evidence: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8, headerless, every field quoted, inner quotes doubled, fields in feed order."""
    (evidence.select(*EVIDENCE_FIELDS).write.mode(mode)
     .csv(path, quoteAll=True, escape='"', header=False, encoding="UTF-8"))


def write_evidence_json(evidence: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line, every value a string."""
    evidence.select(json_value().alias("value")).write.mode(mode).text(path)


def write_outbox(evidence: DataFrame, path: str, mode: str = "overwrite",
                 allowed: Sequence[str] = DEFAULT_ALLOWED_PREDICATES) -> None:
    """Review messages of allow-listed rows, stored rather than posted."""
    rows = evidence.where(F.col("predicate").isin(list(allowed)))
    msg = review_message(F.col("predicate"), F.col("subject"), F.col("obj"), F.col("pmid"), F.col("term"))
    rows.select(*EVIDENCE_FIELDS, msg.alias("message")).write.mode(mode).parquet(path)


def write_audit(evidence: DataFrame, rejected: DataFrame | None, path: str, mode: str = "overwrite") -> None:
    """Every evidence row unfiltered, and the sentences that failed, side by side."""
    evidence.select(*EVIDENCE_FIELDS).write.mode(mode).parquet(f"{path.rstrip('/')}/evidence")
    if rejected is not None:
        rejected.write.mode(mode).parquet(f"{path.rstrip('/')}/rejected_sentences")
