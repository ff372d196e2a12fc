"""The article store: five tables kept consistent across incremental loads.

Tables and keys: ``terms`` (term), ``abstracts`` (id), ``terms_abstracts``
(term_id, abstract_id), ``sentences`` (abstract_id, sentence_num) and
``relations`` (abstract_id, sentence_num, relation_num). Parquet has no
multi-table transaction, so every write is an anti-join on the table's own key
and a load is finished only when its completion marker is written last.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from factloom.functions.text import epoch_millis
from factloom.operators.joins import small_side
from factloom.operators.ranking import rank_within

# Column widths of the relational layout the store exports to.
COLUMN_WIDTHS = {
    "terms": {"term": 100},
    "abstracts": {"db": 50, "journal_title": 1000, "journal_vol": 50, "journal_issue": 50,
                  "authors": 1000, "title": 1000},
    "sentences": {"sentence": 2000},
    "relations": {"subject": 100, "predicate": 100, "object": 100},
}


def dedupe_links(links: DataFrame) -> DataFrame:
    """One link per (term_id, abstract_id) with both ids present: smallest link_id and copies."""
    return (links.where(F.col("term_id").isNotNull() & F.col("abstract_id").isNotNull())
            .groupBy("term_id", "abstract_id")
            .agg(F.min("link_id").alias("link_id"), F.count(F.lit(1)).alias("copies")))


def orphan_links(links: DataFrame, terms: DataFrame, abstracts: DataFrame) -> DataFrame:
    """Links whose non-null term or article id does not exist; null ids are not orphans."""
    term_ids = small_side(terms.select(F.col("term_id").alias("t_id")).distinct()
                          .withColumn("t_ok", F.lit(True)))
    art_ids = abstracts.select(F.col("id").alias("a_id")).distinct().withColumn("a_ok", F.lit(True))
    j = (links.join(term_ids, links["term_id"] == term_ids["t_id"], "left")
         .join(art_ids, links["abstract_id"] == art_ids["a_id"], "left"))
    bad_term = F.col("term_id").isNotNull() & F.col("t_ok").isNull()
    bad_art = F.col("abstract_id").isNotNull() & F.col("a_ok").isNull()
    missing = (F.when(bad_term & bad_art, "both").when(bad_term, "term").otherwise("abstract"))
    return j.where(bad_term | bad_art).select("link_id", "term_id", "abstract_id", missing.alias("missing"))


def missing_parents(links: DataFrame, terms: DataFrame, abstracts: DataFrame, sentences: DataFrame,
                    relations: DataFrame) -> DataFrame:
    """Ids that a table of the store refers to but their own table lacks, with the number of referring ``rows``.

    ``sentence_num`` is set for missing sentences only; null ids refer to nothing.
    """
    no_num = F.lit(None).cast("int").alias("sentence_num")

    def missing(reference: str, children: DataFrame, parents: DataFrame) -> DataFrame:
        used = children.where("parent_id IS NOT NULL").groupBy("parent_id", "sentence_num").agg(
            F.count(F.lit(1)).alias("rows"))
        return used.join(parents, parents.columns, "left_anti").select(
            F.lit(reference).alias("reference"), "parent_id", "sentence_num", "rows")

    def ids(rows: DataFrame, column: str, *more: str | Column) -> DataFrame:
        return rows.select(F.col(column).alias("parent_id"), *more)

    articles = ids(abstracts, "id")
    return (missing("terms_abstracts.term_id", ids(links, "term_id", no_num), ids(terms, "term_id"))
            .unionByName(missing("terms_abstracts.abstract_id", ids(links, "abstract_id", no_num), articles))
            .unionByName(missing("sentences.abstract_id", ids(sentences, "abstract_id", no_num), articles))
            .unionByName(missing("relations.abstract_id", ids(relations, "abstract_id", no_num), articles))
            .unionByName(missing("relations.sentence_id", ids(relations, "abstract_id", "sentence_num"),
                                 ids(sentences, "abstract_id", "sentence_num"))))


def blocked_deletes(changes: DataFrame, sentences: DataFrame) -> DataFrame:
    """Requested deletes refused because sentences still refer to the article."""
    per_article = sentences.groupBy(F.col("abstract_id").alias("old_id")).agg(
        F.countDistinct("sentence_num").alias("sentences"))
    return (changes.where(F.col("new_id").isNull()).join(per_article, "old_id", "inner")
            .select("change_id", "old_id", "sentences"))


def resolve_key_changes(changes: DataFrame, stored_ids: DataFrame, sentences: DataFrame) -> DataFrame:
    """Decide every requested article key change.

    Changes apply in ``requested_at`` order (ties by ``change_id``) and only the
    last change per old id counts. ``action`` is ``update``, ``delete``,
    ``blocked_delete`` (sentences still refer to the article), ``skipped_update``
    (the new id is already stored, or an earlier change claims it) or ``superseded``.
    """
    c = changes.where(F.col("table_name") == "abstracts")
    last = Window.partitionBy("old_id").orderBy(F.col("requested_at").desc(), F.col("change_id").desc())
    c = c.withColumn("_pos", F.row_number().over(last))
    referenced = sentences.select(F.col("abstract_id").alias("old_id")).distinct() \
        .withColumn("_has_sentences", F.lit(True))
    stored = stored_ids.select(F.col("id").alias("new_id")).distinct().withColumn("_stored", F.lit(True))
    c = c.join(referenced, "old_id", "left").join(stored, "new_id", "left")
    # Deletes carry no new id; give each its own window group so they never pile up.
    claim = Window.partitionBy(F.coalesce(F.col("new_id"), -F.col("change_id"))).orderBy(
        "requested_at", "change_id")
    live_update = (F.col("_pos") == 1) & F.col("new_id").isNotNull() & F.col("_stored").isNull()
    # Only updates that can still apply claim their new id.
    c = c.withColumn("_claim", F.when(live_update, F.sum(live_update.cast("int")).over(
        claim.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    action = (F.when(F.col("_pos") > 1, "superseded")
              .when(F.col("new_id").isNull() & F.col("_has_sentences").isNotNull(), "blocked_delete")
              .when(F.col("new_id").isNull(), "delete")
              .when(F.col("_stored").isNotNull() | (F.col("_claim") > 1), "skipped_update")
              .otherwise("update"))
    return c.select("change_id", "old_id", "new_id", "requested_at", action.alias("action"))


def remap_ids(df: DataFrame, column: str, resolved: DataFrame, drop_deleted: bool = False) -> DataFrame:
    """Apply decided changes to ``column``: updates cascade; applied deletes null the id or drop the row."""
    applied = resolved.where(F.col("action").isin("update", "delete")).select(
        F.col("old_id").alias("_old"), F.col("new_id").alias("_new"), F.col("action").alias("_action"))
    j = df.join(small_side(applied), df[column] == F.col("_old"), "left")
    if drop_deleted:
        j = j.where(F.col("_action").isNull() | (F.col("_action") != "delete"))
    new_value = F.when(F.col("_action") == "update", F.col("_new")) \
        .when(F.col("_action") == "delete", F.lit(None)).otherwise(F.col(column))
    return j.withColumn(column, new_value.cast(df.schema[column].dataType)).drop("_old", "_new", "_action")


OUTCOMES = {"update": "updated", "delete": "deleted", "blocked_delete": "blocked", "skipped_update": "skipped",
            "superseded": "superseded"}


def key_change_outcomes(resolved: DataFrame, tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """What became of each change, and how many rows it changes in each table (name -> rows, id column)."""
    applied = F.col("action").isin("update", "delete")
    ids = [rows.select(F.col(column).alias("old_id"), F.lit(name).alias("table")) for name, (rows, column) in tables.items()]
    held = (reduce(DataFrame.unionByName, ids).join(small_side(resolved.where(applied).select("old_id")), "old_id", "left_semi")
            .groupBy("old_id").agg(*[F.count_if(F.col("table") == name).alias(name) for name in tables]))
    outcome = F.create_map(*[F.lit(x) for pair in OUTCOMES.items() for x in pair])[F.col("action")]
    return resolved.join(held, "old_id", "left").select(
        "change_id", outcome.alias("outcome"),
        *[F.when(applied, F.coalesce(name, F.lit(0))).otherwise(0).cast("bigint").alias(name) for name in tables])


def export_relations(relations: DataFrame, sentence_ids: DataFrame, abstracts: DataFrame, start: int = 0) -> DataFrame:
    """Stored relations in the relational layout: numbered after ``start``, with their sentence's id.

    A relation loaded twice counts once, by its smallest ``relation_id``. Relations without
    a stored article or sentence are left out, as the target refuses them.
    """
    key = ["abstract_id", "sentence_num", "relation_num"]
    values = ["subject", "predicate", "object", "extract_date"]
    one = relations.groupBy(*key).agg(F.min_by(F.struct(*values), "relation_id").alias("r")).select(*key, "r.*")
    kept = one.join(abstracts.select(F.col("id").alias("abstract_id")), "abstract_id", "left_semi").join(
        sentence_ids.select("abstract_id", "sentence_num", F.col("id").alias("sentence_id")), ["abstract_id", "sentence_num"])
    return assign_ids(kept, key, start).select(F.col("id").cast("bigint").alias("id"), "abstract_id", "sentence_id", *values)


def assign_ids(df: DataFrame, order: list[str], start: int = 0, name: str = "id") -> DataFrame:
    """Dense surrogate ids from ``start + 1`` in the order of ``order`` (a unique key)."""
    return rank_within(df, [], order, name, start)


def export_layout_links(links: DataFrame, start: int = 0) -> DataFrame:
    """Distinct (term_id, abstract_id) pairs, nulls included, with surrogate ids after ``start``."""
    pairs = links.select("term_id", "abstract_id").distinct()
    ordered = pairs.withColumn("_t", F.coalesce("term_id", F.lit(-1))).withColumn(
        "_a", F.coalesce("abstract_id", F.lit(-1)))
    ordered = ordered.withColumn("_tn", F.col("term_id").isNull()).withColumn("_an", F.col("abstract_id").isNull())
    return assign_ids(ordered, ["_tn", "_t", "_an", "_a"], start).select("id", "term_id", "abstract_id")


def evidence_from_store(triples: DataFrame, links: DataFrame, terms: DataFrame,
                        abstracts: DataFrame) -> DataFrame:
    """Triples joined to the terms that link their article, with the article's date.

    Links are deduplicated first; the term texts (a fixed, size-checked list) are a
    broadcast lookup, and the article dates join on the article id.
    """
    pairs = (links.where(F.col("term_id").isNotNull() & F.col("abstract_id").isNotNull())
             .select("term_id", "abstract_id").distinct())
    named = pairs.join(small_side(terms.select("term_id", "term").dropDuplicates(["term_id"])), "term_id")
    dates = abstracts.select(F.col("id").alias("abstract_id"),
                             epoch_millis(F.col("pub_date")).alias("_ms"))
    ev = triples.join(named, "abstract_id").join(dates, "abstract_id", "left")
    return ev.select(F.col("abstract_id").cast("string").alias("pmid"), "sentence_num", "relation_num",
                     "term_id", "predicate", "subject", F.col("object").alias("obj"), "term",
                     F.coalesce(F.col("_ms"), F.lit(0)).cast("bigint").alias("timestamp"))


def over_width(df: DataFrame, table: str, key: list[str],
               widths: Mapping[str, Mapping[str, int]] = COLUMN_WIDTHS) -> DataFrame:
    """Rows with values longer than the target column width: (key..., column, length, width)."""
    limits = widths.get(table, {})
    checks = [F.struct(F.lit(c).alias("column"), F.length(c).alias("length"), F.lit(w).alias("width"))
              for c, w in limits.items() if c in df.columns]
    if not checks:
        return df.select(*key, F.lit(None).cast("string").alias("column"), F.lit(None).cast("int").alias("length"),
                         F.lit(None).cast("int").alias("width")).where(F.lit(False))
    found = df.select(*key, F.explode(F.array(*checks)).alias("c")).where(F.col("c.length") > F.col("c.width"))
    return found.select(*key, "c.column", "c.length", "c.width")


def export_jdbc(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str],
                batch_size: int = 10_000) -> None:
    """Write store tables to a relational database over JDBC, parents first."""
    for name in ("terms", "abstracts", "terms_abstracts", "sentences", "relations"):
        if name in tables:
            (tables[name].write.mode("append").option("batchsize", batch_size)
             .jdbc(url, name, properties=dict(properties)))
