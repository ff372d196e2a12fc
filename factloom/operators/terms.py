"""Search terms and chat research requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.functions.text import strip_space
from factloom.operators.ranking import rank_within

DEFAULT_BOT = "semanticbot"


def active_terms(terms: DataFrame) -> DataFrame:
    """Enabled terms exactly as stored; repeated texts under other ids all stay."""
    return terms.where(F.col("search")).select("term_id", "term")


def import_terms(lines: DataFrame, run_date: dt.date | None = None, column: str = "term") -> DataFrame:
    """Term-file lines to enabled terms: outer space trimmed, empties dropped, repeats collapsed."""
    date = F.lit(run_date) if run_date is not None else F.current_date()
    terms = lines.select(strip_space(F.col(column)).alias("term")).where(F.col("term") != "")
    return terms.distinct().select("term", F.lit(True).alias("search"),
                                   date.cast("date").alias("date_added"))


def append_new_terms(imported: DataFrame, stored: DataFrame) -> DataFrame:
    """Imported terms the store does not hold yet; appending these never duplicates."""
    return imported.join(stored.select(strip_space(F.col("term")).alias("term")).distinct(), "term", "left_anti")


def number_new_terms(lines: DataFrame, stored: DataFrame, run_date: dt.date) -> DataFrame:
    """Rows to append to the stored terms for the lines ``line_num, term`` of new term files.

    Ids go on after the largest stored ``term_id``, in the order in which the terms
    first appear. A stored term counts as known without its outer space; case matters.
    """
    terms = (lines.select("line_num", strip_space(F.col("term")).alias("term")).where(F.col("term") != "")
             .groupBy("term").agg(F.min("line_num").alias("line_num")))
    last = stored.agg(F.max("term_id")).first()[0] or 0
    return rank_within(append_new_terms(terms, stored), [], ["line_num", "term"], "term_id", last).select(
        "term_id", "term", F.lit(True).alias("search"), F.lit(run_date).cast("date").alias("date_added"))


def research_requests(messages: DataFrame, bot: str = DEFAULT_BOT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Messages for the bot become research requests or refusals; other talk is ignored.

    Only column expressions and a filter, so it runs unchanged on a stream;
    ``keep`` names further message columns to carry along (such as ``sent_at``).
    """
    prefix = bot + ": research "
    rest = F.substring(F.col("message"), len(prefix) + 1, 1 << 30)
    term = strip_space(rest)
    is_request = F.col("message").startswith(prefix) & (F.length(rest) > 0) & (term != "")
    kind = F.when(is_request, "research").otherwise("refusal")
    reply = F.when(is_request, F.concat(F.lit("Researching "), term, F.lit("."))) \
        .otherwise(F.concat(F.col("sender"), F.lit(": I don't understand.")))
    return (messages.where(F.col("message").startswith(bot))
            .select("msg_id", "channel", "sender", *keep, kind.alias("kind"),
                    F.when(is_request, term).alias("term"), reply.alias("reply")))


def term_key(term: Column) -> Column:
    """Matching key of a term text: outer space trimmed, inner runs of space collapsed, lower case."""
    return F.lower(F.regexp_replace(strip_space(term), r"\s+", " "))


def merge_term_feeds(terms: DataFrame, requests: DataFrame) -> DataFrame:
    """Bag union of the term file and chat requests; nothing is deduplicated."""
    file_feed = active_terms(terms).select(F.lit("file").alias("source"),
                                           F.col("term_id").alias("origin_id"), "term")
    chat_feed = requests.where(F.col("kind") == "research").select(
        F.lit("chat").alias("source"), F.col("msg_id").alias("origin_id"), "term")
    return file_feed.unionByName(chat_feed)
