"""Store jobs: audits, key changes, surrogate ids and the incremental batch load."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.operators import articles as A
from factloom.operators import extract as X
from factloom.operators import store as ST
from factloom.operators import terms as TM
from factloom.operators import trees as TR
from factloom.operators import word_index as WI
from factloom.operators.joins import small_side
from factloom.operators.ranking import rank_within
from factloom.sources import articles as SA
from factloom.session import checkpoint_dir, scratch_dir, staged
from factloom.sources.tables import read_table, spread

ABSTRACTS_SCHEMA = ("id bigint, db string, pub_date date, journal_title string, journal_vol string, "
                    "journal_issue string, authors string, title string, abstract string, retrieve_date date")
LINKS_SCHEMA = "term_id bigint, abstract_id bigint"
SENTENCES_SCHEMA = "abstract_id bigint, sentence_num int, sentence string, parse_tree string"
RELATIONS_SCHEMA = ("abstract_id bigint, sentence_num int, relation_num int, subject string, "
                    "predicate string, object string, extract_date date")
STORE_TABLES = {"terms": ("term_id bigint, term string, search boolean, date_added date", ["term_id"]),
                "abstracts": (ABSTRACTS_SCHEMA, ["id"]),
                "terms_abstracts": (LINKS_SCHEMA, ["term_id", "abstract_id"]),
                "sentences": (SENTENCES_SCHEMA, ["abstract_id", "sentence_num"]),
                "relations": (RELATIONS_SCHEMA, ["abstract_id", "sentence_num", "relation_num"]),
                "quarantine": ("source_file string, record_id bigint, reason string", ["source_file", "record_id"]),
                "loads": ("id bigint, load_id string", ["id"]),
                "completed": ("load_id string", ["load_id"]),
                "bad_records": ("source_file string, record_num bigint, reason string, xml string", ["source_file", "record_num"]),
                "links": ("term_id bigint, abstract_id bigint, link_id bigint", ["term_id", "abstract_id"]),
                "word_index": ("word string, abstract_id bigint, positions array<int>, segment string", ["word", "abstract_id"]),
                "indexed": ("abstract_id bigint, segment string", ["abstract_id"]),
                "searched": ("term_id bigint, term string, segment string", ["term_id", "term", "segment"]),
                "segments": ("segment string", ["segment"])}

# Tables that hold article ids, and the column that does.
CHANGED_TABLES = {"stored_abstracts": "id", "stored_links": "abstract_id", "sentence_trees": "abstract_id",
                  "stored_relations": "abstract_id"}


def dedupe_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.dedupe_links(read_table(spark, base_dir, "stored_links"))


def orphan_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.orphan_links(read_table(spark, base_dir, "stored_links"), read_table(spark, base_dir, "terms"),
                           read_table(spark, base_dir, "stored_abstracts"))


def blocked_deletes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.blocked_deletes(read_table(spark, base_dir, "key_changes"),
                              read_table(spark, base_dir, "sentence_trees"))


def resolved_key_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every requested change with its decision, including blocked deletes and skipped updates."""
    return ST.resolve_key_changes(read_table(spark, base_dir, "key_changes"),
                                  read_table(spark, base_dir, "stored_abstracts"),
                                  read_table(spark, base_dir, "sentence_trees"))


def apply_key_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store's links after the requested article key changes."""
    resolved = resolved_key_changes(spark, base_dir)
    links = read_table(spark, base_dir, "stored_links").select("link_id", "term_id", "abstract_id")
    return ST.remap_ids(links, "abstract_id", resolved)


def write_key_changes(spark: SparkSession, base_dir: str, resolved: DataFrame, out_dir: str) -> None:
    """Write the store's four tables with the decided changes applied, each to a folder of ``out_dir``."""
    for name, column in CHANGED_TABLES.items():
        changed = ST.remap_ids(read_table(spark, base_dir, name), column, resolved, drop_deleted=name == "stored_abstracts")
        changed.write.parquet(os.path.join(out_dir, name))


def key_change_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the requested key changes to the whole store; what became of each, and the rows it changed.

    Deletes are refused while sentences or relations refer to the article.
    """
    tables = {name: read_table(spark, base_dir, name) for name in CHANGED_TABLES}
    referring = tables["sentence_trees"].select("abstract_id").union(tables["stored_relations"].select("abstract_id"))
    resolved = staged(ST.resolve_key_changes(read_table(spark, base_dir, "key_changes"), tables["stored_abstracts"], referring),
                      "key-changes")
    write_key_changes(spark, base_dir, resolved, scratch_dir(spark, "changed-store"))
    names = ("abstracts", "links", "sentences", "relations")
    return ST.key_change_outcomes(resolved, {
        name: (tables[table], column) for name, (table, column) in zip(names, CHANGED_TABLES.items())})


def store_reference_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing parents of all five references between the store's tables."""
    return ST.missing_parents(*[read_table(spark, base_dir, name) for name in (
        "stored_links", "terms", "stored_abstracts", "sentence_trees", "stored_relations")])


def store_relations_export(spark: SparkSession, base_dir: str, start: int = 0) -> DataFrame:
    """The stored relations as written for the relational target."""
    return staged(ST.export_relations(read_table(spark, base_dir, "stored_relations"), assign_sentence_ids(spark, base_dir),
                                      read_table(spark, base_dir, "stored_abstracts"), start), "relations-export")


def import_term_lines(spark: SparkSession, lines: DataFrame, store_dir: str, run_date: dt.date) -> int:
    """Add the terms of new files (``line_num, term``) to the store's terms; a rerun adds none."""
    return _append_new(spark, store_dir, "terms", TM.number_new_terms(lines, _read_store(spark, store_dir, "terms"), run_date))


def assign_sentence_ids(spark: SparkSession, base_dir: str, start: int = 0) -> DataFrame:
    keys = read_table(spark, base_dir, "sentence_trees").select("abstract_id", "sentence_num").distinct()
    return ST.assign_ids(keys, ["abstract_id", "sentence_num"], start).select(
        "abstract_id", "sentence_num", F.col("id").cast("bigint").alias("id"))


def export_store_layout(spark: SparkSession, base_dir: str, start: int = 0) -> DataFrame:
    return ST.export_layout_links(read_table(spark, base_dir, "stored_links"), start)


def store_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evidence rows of the store: each two-argument relation of a stored article's sentences,
    once per term linked to the article, with the article's date in epoch milliseconds
    (0 when unknown). Repeated links count once; links with a missing id are skipped.
    """
    triples = X.binary_triples(X.extract_from_trees(
        spread(read_table(spark, base_dir, "sentence_trees")).select("abstract_id", "sentence_num", "sentence",
                                                                     "parse_tree"),
        read_table(spark, base_dir, "lexicon")))
    return ST.evidence_from_store(triples, read_table(spark, base_dir, "stored_links"),
                                  read_table(spark, base_dir, "terms"),
                                  read_table(spark, base_dir, "stored_abstracts"))


def relational_layout(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> dict[str, DataFrame]:
    """The five store tables in the relational layout, ready for ``export_jdbc``.

    Surrogate ids are dense and numbered per partition with a small offsets table
    (no single-task window): terms by text, links by pair, sentences by
    (abstract_id, sentence_num); ``relations.sentence_id`` is resolved by a join on
    the sentence key.
    """
    date = run_date if run_date is not None else dt.date.today()
    terms = read_table(spark, base_dir, "terms")
    term_rows = terms.groupBy("term").agg(F.max("search").alias("search"), F.min("date_added").alias("date_added"))
    term_ids = ST.assign_ids(term_rows, ["term"])
    # Several tables need the articles and the sentences, and numbering reads its rows twice.
    abstracts = staged(merged_abstracts(spark, base_dir, date), "abstracts")
    loaded = abstracts.select(F.col("id").alias("abstract_id"))
    links = (read_table(spark, base_dir, "stored_links").select("term_id", "abstract_id")
             .join(terms.select("term_id", "term").distinct(), "term_id").join(term_ids.select("id", "term"), "term")
             .select(F.col("id").alias("term_id"), "abstract_id").join(loaded, "abstract_id", "left_semi"))
    sentence_rows = staged(TR.dedupe_sentences(spread(read_table(spark, base_dir, "sentence_trees"))
                                               .select("abstract_id", "sentence_num", "sentence", "parse_tree")
                                               .join(loaded, "abstract_id", "left_semi")), "sentences")
    sentences = ST.assign_ids(sentence_rows, ["abstract_id", "sentence_num"]).select(
        "id", "abstract_id", "sentence_num", "sentence", "parse_tree")
    relations = staged(relations_of(sentence_rows.select("abstract_id", "sentence_num", "sentence", "parse_tree"),
                                    read_table(spark, base_dir, "lexicon"), date), "relations")
    relations = relations.join(sentences.select(F.col("id").alias("sentence_id"), "abstract_id", "sentence_num"),
                               ["abstract_id", "sentence_num"])
    relations = ST.assign_ids(relations, ["abstract_id", "sentence_num", "relation_num"]).select(
        "id", "abstract_id", "sentence_id", "subject", "predicate", "object", "extract_date")
    return {
        "terms": term_ids.select("id", "term", "search", "date_added"),
        "abstracts": abstracts,
        "terms_abstracts": ST.export_layout_links(links),
        "sentences": sentences,
        "relations": relations,
    }


def store_width_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of the relational layout longer than their target column widths.

    A relational store would truncate or refuse them, so they are listed before an
    export: table, row id, column, length and width.
    """
    parts = [ST.over_width(df, name, ["id"]).select(F.lit(name).alias("table"), "id", "column", "length", "width")
             for name, df in relational_layout(spark, base_dir).items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _new_abstracts(firsts: DataFrame, stored: DataFrame, run_date) -> DataFrame:
    new = firsts.join(stored.select(F.col("id").alias("pmid")), "pmid", "left_anti")
    return new.select(F.col("pmid").alias("id"), F.lit("pubmed").alias("db"), "pub_date", "journal_title",
                      "journal_vol", "journal_issue", "authors", "title", "abstract",
                      F.lit(run_date).cast("date").alias("retrieve_date"))


def load_article_store(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Run the incremental store load and return the store's abstracts table.

    A fresh store under the shared checkpoint folder is seeded with the abstracts an
    earlier run stored; ``run_store_load`` then quarantines unreadable records, adds
    new articles (a stored row always wins), links every matching term to new and
    old articles, splits and extracts the new articles only, and writes the
    completion marker. Equal to ``merged_abstracts`` by construction.
    """
    date = run_date if run_date is not None else dt.date.today()
    store_dir = scratch_dir(spark, "store")
    cols = [c.split(" ")[0] for c in ABSTRACTS_SCHEMA.split(", ")]
    read_table(spark, base_dir, "stored_abstracts").select(*cols).write.parquet(os.path.join(store_dir, "abstracts"))
    run_store_load(spark, read_table(spark, base_dir, "article_records"), read_table(spark, base_dir, "terms"),
                   read_table(spark, base_dir, "lexicon"),
                   read_table(spark, base_dir, "sentence_trees").select("abstract_id", "sentence_num", "sentence",
                                                                        "parse_tree"),
                   store_dir, date)
    return _read_store(spark, store_dir, "abstracts")


def merged_abstracts(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The abstracts table after a load, stated as one DataFrame: stored rows plus new first copies."""
    stored = read_table(spark, base_dir, "stored_abstracts")
    firsts = A.first_records(SA.parse_records(read_table(spark, base_dir, "article_records")))
    date = run_date if run_date is not None else dt.date.today()
    cols = [c.split(" ")[0] for c in ABSTRACTS_SCHEMA.split(", ")]
    return stored.select(*cols).unionByName(_new_abstracts(firsts, stored, date))


def _sentences_of(new_abstracts: DataFrame, supplied_trees: DataFrame) -> DataFrame:
    split = A.split_sentences(new_abstracts.select(F.col("id").alias("pmid"), "abstract"))
    parsed = A.attach_parses(split, supplied_trees)
    return parsed.select(F.col("pmid").alias("abstract_id"), "sentence_num", "sentence", "parse_tree")


def relations_of(sentences: DataFrame, lexicon: DataFrame, run_date) -> DataFrame:
    """Two-argument relations of stored sentences in the relations layout."""
    triples = X.binary_triples(X.extract_from_trees(sentences, lexicon))
    return triples.select("abstract_id", "sentence_num", "relation_num", "subject", "predicate", "object",
                          F.lit(run_date).cast("date").alias("extract_date"))


def load_store_relations(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Relations of a store load: stored sentences plus the sentences of newly loaded articles."""
    date = run_date if run_date is not None else dt.date.today()
    stored_sentences = spread(read_table(spark, base_dir, "sentence_trees")).select(
        "abstract_id", "sentence_num", "sentence", "parse_tree")
    stored = read_table(spark, base_dir, "stored_abstracts")
    # Only the abstract text of new articles is needed, so the other record fields are never parsed.
    firsts = A.first_records(SA.parse_records(read_table(spark, base_dir, "article_records")), ["abstract"])
    new = firsts.join(stored.select(F.col("id").alias("pmid")), "pmid", "left_anti") \
        .select(F.col("pmid").alias("id"), "abstract")
    fresh = _sentences_of(new, stored_sentences)
    fresh = fresh.join(stored_sentences.select("abstract_id", "sentence_num").distinct(),
                       ["abstract_id", "sentence_num"], "left_anti")
    return relations_of(stored_sentences.unionByName(fresh), read_table(spark, base_dir, "lexicon"), date)


def _table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table folder exists; the path check of a read is eager."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def _read_store(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    path = os.path.join(store_dir, name)
    schema = STORE_TABLES[name][0]
    if _table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _append_new(spark: SparkSession, store_dir: str, name: str, rows: DataFrame) -> int:
    """Append rows whose key the table does not hold yet; returns how many were added.

    A table that does not exist yet is created, empty if need be, so every table
    of the store can be read after the first load.
    """
    schema, key = STORE_TABLES[name]
    cols = [c.split(" ")[0] for c in schema.split(", ")]
    path = os.path.join(store_dir, name)
    fresh = rows.select(*cols).join(_read_store(spark, store_dir, name).select(*key).distinct(), key, "left_anti")
    fresh = fresh.dropDuplicates(key)
    # Materialise before writing into the folder the anti-join read from.
    added = staged(fresh, f"new-{name}")
    n = added.count()
    if n or not _table_exists(spark, path):
        added.write.mode("append").parquet(path)
    return n


def load_record_files(spark: SparkSession, records: DataFrame, store_dir: str) -> DataFrame:
    """Records of downloaded files, readable or not: ``source_file, record_num, pmid, reason``.

    Those that can't be read are added with their text to the store's table ``bad_records``,
    unless an earlier load did. ``records`` comes from ``read_article_files``.
    """
    checkpoint_dir(spark)
    parsed = SA.parse_records(records).select(
        "source_file", F.col("record_id").alias("record_num"), "pmid", F.when(F.col("status") != "ok", F.col("status")).alias("reason"))
    parsed = staged(parsed, "records")
    bad = parsed.where("reason IS NOT NULL").join(
        records.select("source_file", F.col("record_id").alias("record_num"), "xml"), ["source_file", "record_num"])
    _append_new(spark, store_dir, "bad_records", bad)
    return parsed


def stored_index(spark: SparkSession, store_dir: str) -> DataFrame:
    """The store's word index, ``word, abstract_id, positions``, as far as loads have finished it."""
    finished = small_side(_read_store(spark, store_dir, "segments"))
    return _read_store(spark, store_dir, "word_index").join(finished, "segment", "left_semi").select(
        "word", "abstract_id", "positions")


def index_and_link(spark: SparkSession, store_dir: str, articles: DataFrame, terms: DataFrame,
                   add_links: Callable[[DataFrame], int]) -> int:
    """Extend the store's word index by the ``articles`` that it lacks, and link terms to articles by it.

    Terms that the last load searched are looked up in the new articles only, other terms
    in the whole index, so no stored text is read again. ``add_links`` gets the found
    ``term_id, abstract_id``, must skip known ones and returns how many it added.

    Each load writes a segment of its own and names it in ``segments`` last. What a stopped
    load left is never read, and the next load does its work again.
    """
    finished = _read_store(spark, store_dir, "segments")
    last = finished.agg(F.max("segment")).first()[0]
    current = small_side(finished)
    done = _read_store(spark, store_dir, "indexed").join(current, "segment", "left_semi")
    fresh = articles.select("id", "title", "abstract").join(done.select(F.col("abstract_id").alias("id")), "id", "left_anti")
    enabled = TM.active_terms(terms).distinct()
    searched = _read_store(spark, store_dir, "searched").where(F.col("segment") == F.lit(last)).drop("segment")
    new_terms = enabled.join(searched, ["term_id", "term"], "left_anti").withColumn("search", F.lit(True))
    if last is not None and fresh.isEmpty() and new_terms.isEmpty():
        return 0
    segment = f"{int((last or '0').split('-')[0]) + 1:08d}-{uuid.uuid4().hex[:12]}"

    def write(name: str, rows: DataFrame) -> DataFrame:
        path = os.path.join(store_dir, name, f"segment={segment}")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    entries = write("word_index", WI.index_articles(fresh))
    links = WI.find_terms(terms, entries)
    if last is not None:
        links = links.unionByName(WI.find_terms(new_terms, stored_index(spark, store_dir)))
    added = add_links(links)
    write("indexed", fresh.select(F.col("id").alias("abstract_id")))
    write("searched", enabled)
    _append_new(spark, store_dir, "segments", spark.createDataFrame([(segment,)], "segment string"))
    return added


def store_word_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word index of all stored articles, built from those of earlier runs and extended by a load's new ones."""
    store_dir = scratch_dir(spark, "indexed-store")
    no_terms = spark.createDataFrame([], "term_id bigint, term string, search boolean")
    for articles in (read_table(spark, base_dir, "stored_abstracts"), staged(
            merged_abstracts(spark, base_dir).select("id", "title", "abstract"), "articles")):
        index_and_link(spark, store_dir, articles, no_terms, lambda links: 0)
    return stored_index(spark, store_dir)


def add_numbered_links(spark: SparkSession, store_dir: str, links: DataFrame, above: int = 0) -> int:
    """Append links that the store's table ``links`` lacks, with numbers over all present ones and over ``above``."""
    stored = _read_store(spark, store_dir, "links")
    start = max(above, stored.agg(F.max("link_id")).first()[0] or 0)
    fresh = links.join(stored, ["term_id", "abstract_id"], "left_anti")
    return _append_new(spark, store_dir, "links", rank_within(fresh, [], ["term_id", "abstract_id"], "link_id", start))


def load_store_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """The store's links after a load: stored ones, and every enabled term with each article that has all its words."""
    store_dir = scratch_dir(spark, "linked-store")
    stored = read_table(spark, base_dir, "stored_links")
    ST.dedupe_links(stored).select("term_id", "abstract_id", "link_id").write.parquet(os.path.join(store_dir, "links"))
    above = stored.agg(F.max("link_id")).first()[0] or 0
    articles = staged(merged_abstracts(spark, base_dir).select("id", "title", "abstract"), "articles")
    index_and_link(spark, store_dir, articles, read_table(spark, base_dir, "terms"),
                   lambda links: add_numbered_links(spark, store_dir, links, above))
    return _read_store(spark, store_dir, "links")


def run_store_load(spark: SparkSession, records: DataFrame, terms: DataFrame, lexicon: DataFrame,
                   supplied_trees: DataFrame, store_dir: str, run_date: dt.date) -> dict[str, int]:
    """Incrementally load downloaded article records into the store at ``store_dir``.

    Parents are written first: quarantine, the load manifest (so that a stop right
    after it is repaired too), abstracts (a stored row always wins), links of every matching term to new and old articles,
    sentences and relations of articles whose load has not completed, and last
    the completion marker. Every append skips keys already present, so a rerun
    adds nothing and a rerun after a failure finishes the half-done load.
    """
    checkpoint_dir(spark)
    load_id = f"{run_date.isoformat()}-{uuid.uuid4().hex[:12]}"
    # Parse every record once: the quarantine and the new abstracts both read this copy.
    needed = ["record_id", "source_file", "fetched_at", "status", "pmid", "journal_title", "journal_vol",
              "journal_issue", "title", "abstract", "authors", "pub_date"]
    parsed = staged(SA.parse_records(records).select(*needed), "records")
    added = {"terms": _append_new(spark, store_dir, "terms", terms)}
    added["quarantine"] = _append_new(spark, store_dir, "quarantine", SA.malformed_records(parsed))
    firsts = A.first_records(parsed)
    stored = _read_store(spark, store_dir, "abstracts")
    new = _new_abstracts(firsts, stored, run_date)
    added["loads"] = _append_new(spark, store_dir, "loads",
                                 new.select("id", F.lit(load_id).alias("load_id")))
    added["abstracts"] = _append_new(spark, store_dir, "abstracts", new)
    abstracts = _read_store(spark, store_dir, "abstracts")
    added["terms_abstracts"] = index_and_link(
        spark, store_dir, abstracts, terms, lambda links: _append_new(spark, store_dir, "terms_abstracts", links))
    pending = (_read_store(spark, store_dir, "loads")
               .join(_read_store(spark, store_dir, "completed"), "load_id", "left_anti"))
    todo = abstracts.join(pending.select("id"), "id", "left_semi")
    sentences = _sentences_of(todo, supplied_trees)
    added["sentences"] = _append_new(spark, store_dir, "sentences", sentences)
    todo_sentences = _read_store(spark, store_dir, "sentences").join(
        todo.select(F.col("id").alias("abstract_id")), "abstract_id", "left_semi")
    added["relations"] = _append_new(spark, store_dir, "relations",
                                     relations_of(todo_sentences, lexicon, run_date))
    done = pending.select("load_id").distinct()
    added["completed"] = _append_new(spark, store_dir, "completed", done)
    return added


KEY_CHANGE_OUTCOMES_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY old_id ORDER BY requested_at DESC, change_id DESC) AS pos
  FROM key_changes WHERE table_name = 'abstracts'
), d AS (
  SELECT *, CASE
      WHEN pos > 1 THEN 'superseded'
      WHEN new_id IS NULL AND (old_id IN (SELECT abstract_id FROM sentence_trees)
                               OR old_id IN (SELECT abstract_id FROM stored_relations)) THEN 'blocked'
      WHEN new_id IS NULL THEN 'deleted'
      WHEN new_id IN (SELECT id FROM stored_abstracts) THEN 'skipped' ELSE 'free' END AS state
  FROM c
), o AS (
  SELECT change_id, old_id, CASE WHEN state <> 'free' THEN state
      WHEN row_number() OVER (PARTITION BY state, new_id ORDER BY requested_at, change_id) = 1 THEN 'updated'
      ELSE 'skipped' END AS outcome
  FROM d
)
SELECT change_id, outcome,
  CASE WHEN outcome IN ('updated', 'deleted') THEN (SELECT count(*) FROM stored_abstracts x WHERE x.id = o.old_id) ELSE 0 END AS abstracts,
  CASE WHEN outcome IN ('updated', 'deleted') THEN (SELECT count(*) FROM stored_links x WHERE x.abstract_id = o.old_id) ELSE 0 END AS links,
  CASE WHEN outcome IN ('updated', 'deleted') THEN (SELECT count(*) FROM sentence_trees x WHERE x.abstract_id = o.old_id) ELSE 0 END AS sentences,
  CASE WHEN outcome IN ('updated', 'deleted') THEN (SELECT count(*) FROM stored_relations x WHERE x.abstract_id = o.old_id) ELSE 0 END AS relations
FROM o
"""

STORE_REFERENCE_AUDIT_SQL = """
WITH r AS (
  SELECT 'terms_abstracts.term_id' AS reference, term_id AS parent_id, NULL::INT AS sentence_num FROM stored_links
  WHERE term_id NOT IN (SELECT term_id FROM terms)
  UNION ALL SELECT 'terms_abstracts.abstract_id', abstract_id, NULL FROM stored_links
  WHERE abstract_id NOT IN (SELECT id FROM stored_abstracts)
  UNION ALL SELECT 'sentences.abstract_id', abstract_id, NULL FROM sentence_trees
  WHERE abstract_id NOT IN (SELECT id FROM stored_abstracts)
  UNION ALL SELECT 'relations.abstract_id', abstract_id, NULL FROM stored_relations
  WHERE abstract_id NOT IN (SELECT id FROM stored_abstracts)
  UNION ALL SELECT 'relations.sentence_id', abstract_id, sentence_num FROM stored_relations
  WHERE (abstract_id, sentence_num) NOT IN (SELECT (abstract_id, sentence_num) FROM sentence_trees)
)
SELECT reference, parent_id, sentence_num, count(*) AS "rows" FROM r GROUP BY ALL
"""

STORE_RELATIONS_EXPORT_SQL = """
WITH s AS (
  SELECT abstract_id, sentence_num, row_number() OVER (ORDER BY abstract_id, sentence_num) AS sentence_id
  FROM (SELECT DISTINCT abstract_id, sentence_num FROM sentence_trees)
), r AS (
  SELECT *, row_number() OVER (PARTITION BY abstract_id, sentence_num, relation_num ORDER BY relation_id) AS copy
  FROM stored_relations
)
SELECT row_number() OVER (ORDER BY r.abstract_id, r.sentence_num, relation_num) AS id, r.abstract_id, sentence_id,
       subject, predicate, object, extract_date
FROM r JOIN s ON r.abstract_id = s.abstract_id AND r.sentence_num = s.sentence_num
WHERE copy = 1 AND r.abstract_id IN (SELECT id FROM stored_abstracts)
"""

DEDUPE_LINKS_SQL = """
SELECT term_id, abstract_id, min(link_id) AS link_id, count(*) AS copies
FROM stored_links WHERE term_id IS NOT NULL AND abstract_id IS NOT NULL
GROUP BY term_id, abstract_id
"""

ORPHAN_LINKS_SQL = """
WITH l AS (
  SELECT l.*, l.term_id IS NOT NULL AND l.term_id NOT IN (SELECT term_id FROM terms) AS bt,
         l.abstract_id IS NOT NULL AND l.abstract_id NOT IN (SELECT id FROM stored_abstracts) AS ba
  FROM stored_links l
)
SELECT link_id, term_id, abstract_id,
       CASE WHEN bt AND ba THEN 'both' WHEN bt THEN 'term' ELSE 'abstract' END AS missing
FROM l WHERE bt OR ba
"""

BLOCKED_DELETES_SQL = """
SELECT k.change_id, k.old_id, count(DISTINCT s.sentence_num) AS sentences
FROM key_changes k JOIN sentence_trees s ON s.abstract_id = k.old_id
WHERE k.new_id IS NULL GROUP BY k.change_id, k.old_id
"""

ASSIGN_SENTENCE_IDS_SQL = """
SELECT abstract_id, sentence_num, row_number() OVER (ORDER BY abstract_id, sentence_num) AS id
FROM (SELECT DISTINCT abstract_id, sentence_num FROM sentence_trees)
"""

APPLY_KEY_CHANGES_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY old_id ORDER BY requested_at DESC, change_id DESC) AS pos
  FROM key_changes WHERE table_name = 'abstracts'
), d AS (
  SELECT c.*, old_id IN (SELECT abstract_id FROM sentence_trees) AS referenced,
         new_id IN (SELECT id FROM stored_abstracts) AS taken
  FROM c WHERE pos = 1
), u AS (
  SELECT *, row_number() OVER (PARTITION BY new_id ORDER BY requested_at, change_id) AS claim
  FROM d WHERE new_id IS NOT NULL AND NOT taken
), applied AS (
  SELECT old_id, new_id, 'update' AS action FROM u WHERE claim = 1
  UNION ALL SELECT old_id, NULL, 'delete' FROM d WHERE new_id IS NULL AND NOT referenced
)
SELECT l.link_id, l.term_id,
       CASE WHEN a.action = 'update' THEN a.new_id WHEN a.action = 'delete' THEN NULL ELSE l.abstract_id END
         AS abstract_id
FROM stored_links l LEFT JOIN applied a ON l.abstract_id = a.old_id
"""
