"""Conversations rebuilt from messages that quote each other.

Lines that begin with ">" are quotes, and each further ">" is one level deeper. Runs of
lines of one level are passages. A message answers the latest earlier message whose own
words include a passage that it quotes at the first level; passages are compared by a
hash without case, marks and spacing. Messages linked this way form a conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from factloom.operators.graph import connected_components
from factloom.session import staged

MARKS = r"^(?:[ \t]*>)+[ \t]?"
SPAN = 100_000  # neighbouring message ids that one task looks through for a passage


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))


def split_quotes(messages: DataFrame) -> DataFrame:
    """Add ``passages`` (``level, text``, in order) and ``own``, the message without quotes and quote headers."""
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.struct(
        _level(x).alias("level"), F.regexp_replace(x, MARKS, "").alias("text")))
    start = F.array().cast("array<struct<level:int,text:string>>")
    passages = F.aggregate(lines, start, lambda done, x: F.when(
        (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["level"] == x["level"]),
        F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            x["level"], F.concat_ws("\n", F.get(done, F.size(done) - 1)["text"], x["text"]).alias("text")))))
        .otherwise(F.concat(done, F.array(x))))
    own = F.trim(F.array_join(F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["text"]), "\n"))
    return messages.withColumn("passages", passages).withColumn("own", own)


def _key(text: Column) -> Column:
    return F.xxhash64(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", ""))


def _latest_before(rows: DataFrame) -> DataFrame:
    """For each quote, the latest earlier message with its passage as own words.

    A passage may be in very many messages, so ids are looked through in spans; the
    last find of each span then carries over to later spans.
    """
    rows = rows.withColumn("span", F.floor(F.col("message_id") / SPAN))
    inside = Window.partitionBy("key", "span").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy("key", "span").agg(F.max("origin").alias("last"))
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("key", "span", F.max("last").over(earlier).alias("carried"))
    return (rows.withColumn("here", F.max("origin").over(inside)).where("origin IS NULL").join(carried, ["key", "span"])
            .select("message_id", F.coalesce("here", "carried").alias("parent_id")))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Messages in their conversations: ``message_id, conversation_id, parent_id, text``.

    ``messages`` has ``message_id``, which grows with time, and ``text``. The smallest id
    of a conversation names it, and its messages in order of their ids are in reply order.
    ``text`` is without quotes. Rows that repeat an id are one message; the first text in
    alphabetical order counts. Null ids are left out; blank passages link nothing.
    """
    one = messages.where("message_id IS NOT NULL").groupBy("message_id").agg(F.min("text").alias("text"))
    parts = staged(split_quotes(one), "quote-passages")
    said = parts.select("message_id", F.explode(F.array_distinct(F.concat(
        F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["text"]),
        F.split("own", r"\n\s*\n"), F.array("own")))).alias("said"), F.col("message_id").alias("origin"))
    quoted = parts.select("message_id", F.explode(F.filter("passages", lambda p: p["level"] == 1)).alias("p")) \
        .select("message_id", F.col("p.text").alias("said"), F.lit(None).cast("bigint").alias("origin"))
    rows = said.unionByName(quoted).where(F.col("said").rlike(r"[\p{L}\p{N}]")).select("message_id", _key(F.col("said")).alias("key"), "origin")
    parents = staged(_latest_before(rows).where("parent_id IS NOT NULL").groupBy("message_id")
                     .agg(F.max("parent_id").alias("parent_id")), "quote-parents")
    groups = connected_components(messages.sparkSession, parts.select(F.col("message_id").alias("id")), parents.select(
        F.col("message_id").alias("src"), F.col("parent_id").alias("dst")))
    return (parts.join(groups.select(F.col("id").alias("message_id"), F.col("component").alias("conversation_id")), "message_id")
            .join(parents, "message_id", "left").select("message_id", "conversation_id", "parent_id", F.col("own").alias("text")))
