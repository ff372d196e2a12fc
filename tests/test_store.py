"""Store audits, key changes, surrogate ids and the rerunnable batch load."""

import datetime as dt
import os

import pytest

from factloom.plans import store as P
from factloom.sources.tables import read_table
from tests.conftest import assert_same, rows_of

CASES = [
    (P.dedupe_links, P.DEDUPE_LINKS_SQL),
    (P.orphan_links, P.ORPHAN_LINKS_SQL),
    (P.blocked_deletes, P.BLOCKED_DELETES_SQL),
    (P.assign_sentence_ids, P.ASSIGN_SENTENCE_IDS_SQL),
    (P.apply_key_changes, P.APPLY_KEY_CHANGES_SQL),
    (P.key_change_outcomes, P.KEY_CHANGE_OUTCOMES_SQL),
    (P.store_reference_audit, P.STORE_REFERENCE_AUDIT_SQL),
    (P.store_relations_export, P.STORE_RELATIONS_EXPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, folder, job, sql):
    base = os.path.join(root, folder)
    assert_same(job(spark, base), base, sql)


def test_key_change_decisions(spark):
    from factloom.operators.store import remap_ids, resolve_key_changes
    # Made-up changes: a superseded update, a blocked delete, two updates claiming one id.
    ts = dt.datetime(2015, 1, 1)
    changes = spark.createDataFrame([
        (1, "abstracts", 10, 11, ts), (2, "abstracts", 10, 12, ts + dt.timedelta(1)),
        (3, "abstracts", 20, None, ts), (4, "abstracts", 30, None, ts),
        (5, "abstracts", 40, 99, ts), (6, "abstracts", 50, 99, ts + dt.timedelta(1)),
        (7, "abstracts", 60, 70, ts)],
        "change_id bigint, table_name string, old_id bigint, new_id bigint, requested_at timestamp")
    stored = spark.createDataFrame([(10,), (20,), (30,), (40,), (50,), (60,), (70,)], "id bigint")
    sentences = spark.createDataFrame([(20, 0)], "abstract_id bigint, sentence_num int")
    got = {r.change_id: r.action for r in resolve_key_changes(changes, stored, sentences).collect()}
    assert got == {1: "superseded", 2: "update", 3: "blocked_delete", 4: "delete", 5: "update",
                   6: "skipped_update", 7: "skipped_update"}
    links = spark.createDataFrame([(1, 1, 10), (2, 1, 20), (3, 1, 30), (4, 2, 50), (5, 2, None)],
                                  "link_id bigint, term_id bigint, abstract_id bigint")
    out = rows_of(remap_ids(links, "abstract_id", resolve_key_changes(changes, stored, sentences)))
    assert out == [(1, 1, 12), (2, 1, 20), (3, 1, None), (4, 2, 50), (5, 2, None)]


def test_export_ids_unique_and_after_start(spark, root):
    base = os.path.join(root, "odd")
    rows = rows_of(P.export_store_layout(spark, base, start=1000))
    pairs = rows_of(read_table(spark, base, "stored_links").select("term_id", "abstract_id").distinct())
    assert {(r[1], r[2]) for r in rows} == set(pairs) and len(rows) == len(pairs)
    ids = [r[0] for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) > 1000


def test_over_width_report(spark):
    from factloom.operators.store import over_width
    df = spark.createDataFrame([(1, "x" * 101, "ok")], "id bigint, subject string, predicate string")
    assert [tuple(r) for r in over_width(df, "relations", ["id"]).collect()] == [(1, "subject", 101, 100)]


def test_store_load_is_rerunnable(spark, root, tmp_path):
    base = os.path.join(root, "sf0.001")
    store = str(tmp_path / "store")
    args = (read_table(spark, base, "article_records"), read_table(spark, base, "terms"),
            read_table(spark, base, "lexicon"), read_table(spark, base, "sentence_trees"), store,
            dt.date(2015, 6, 1))
    first = P.run_store_load(spark, *args)
    assert first["abstracts"] > 0 and first["sentences"] > 0 and first["relations"] > 0
    assert first["completed"] == 1
    second = P.run_store_load(spark, *args)
    assert all(v == 0 for v in second.values()), second
    abstracts = spark.read.parquet(os.path.join(store, "abstracts"))
    assert abstracts.count() == abstracts.select("id").distinct().count()
    malformed = spark.read.parquet(os.path.join(store, "quarantine")).count()
    assert malformed == P.SA.malformed_records(P.SA.parse_records(args[0])).count()


def test_half_load_is_repaired(spark, root, tmp_path):
    base = os.path.join(root, "sf0.001")
    store = str(tmp_path / "store")
    records = read_table(spark, base, "article_records")
    # Simulate a load that stopped after writing abstracts and its manifest.
    parsed = P.SA.parse_records(records)
    new = P._new_abstracts(P.A.first_records(parsed), spark.createDataFrame([], "id bigint"), dt.date(2015, 6, 1))
    new.write.parquet(os.path.join(store, "abstracts"))
    new.select("id", P.F.lit("crashed").alias("load_id")).write.parquet(os.path.join(store, "loads"))
    out = P.run_store_load(spark, records, read_table(spark, base, "terms"), read_table(spark, base, "lexicon"),
                           read_table(spark, base, "sentence_trees"), store, dt.date(2015, 6, 2))
    assert out["abstracts"] == 0 and out["sentences"] > 0 and out["relations"] > 0
    done = {r.load_id for r in spark.read.parquet(os.path.join(store, "completed")).collect()}
    assert "crashed" in done


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_store_evidence_matches_brute_force(spark, root, folder):
    from factloom.plans import extraction
    base = os.path.join(root, folder)
    got = rows_of(P.store_evidence(spark, base).select("pmid", "sentence_num", "relation_num", "term_id",
                                                       "predicate", "subject", "obj", "term", "timestamp"))
    # The same result computed row by row on the driver from small collected tables.
    triples = extraction.binary_triples(spark, base).collect()
    links = {(r.term_id, r.abstract_id) for r in read_table(spark, base, "stored_links").collect()
             if r.term_id is not None and r.abstract_id is not None}
    names = {}
    for r in read_table(spark, base, "terms").orderBy("term_id").collect():
        names.setdefault(r.term_id, r.term)
    dates = {r.id: r.pub_date for r in read_table(spark, base, "stored_abstracts").collect()}
    want = []
    for t in triples:
        for term_id, abstract_id in links:
            if abstract_id == t.abstract_id and term_id in names:
                d = dates.get(abstract_id)
                ms = 0 if d is None else int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
                                             .timestamp() * 1000)
                want.append((str(abstract_id), t.sentence_num, t.relation_num, term_id, t.predicate, t.subject,
                             t.object, names[term_id], ms))
    assert got == sorted(want, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_job_equals_merged_abstracts(spark, root, folder):
    base = os.path.join(root, folder)
    day = dt.date(2015, 6, 1)
    loaded = P.load_article_store(spark, base, day)
    assert rows_of(loaded) == rows_of(P.merged_abstracts(spark, base, day))
    assert loaded.count() == loaded.select("id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_relational_layout(spark, root, folder):
    base = os.path.join(root, folder)
    layout = P.relational_layout(spark, base, dt.date(2015, 6, 1))
    for name in ("terms", "terms_abstracts", "sentences", "relations"):
        ids = [r.id for r in layout[name].select("id").collect()]
        assert len(ids) == len(set(ids)) and (not ids or (min(ids) == 1 and max(ids) == len(ids))), name
    sentences = {(r.abstract_id, r.sentence_num): r.id for r in layout["sentences"].collect()}
    for r in layout["relations"].collect():
        assert r.sentence_id in sentences.values()
    articles = {r.id for r in layout["abstracts"].select("id").collect()}
    assert {abstract_id for abstract_id, _ in sentences} <= articles
    # Every exported link names a term text that the store links to the article, and none is lost.
    names = {r.id: r.term for r in layout["terms"].collect()}
    stored_names = {r.term_id: r.term for r in read_table(spark, base, "terms").collect()}
    stored = {(stored_names[r.term_id], r.abstract_id) for r in read_table(spark, base, "stored_links").collect()
              if r.term_id in stored_names and r.abstract_id in articles}
    assert {(names[r.term_id], r.abstract_id) for r in layout["terms_abstracts"].collect()} == stored
    assert layout["terms"].count() == read_table(spark, base, "terms").select("term").distinct().count()
    report = P.store_width_report(spark, base).collect()
    sentences_too_long = layout["sentences"].where(P.F.length("sentence") > 2000).count()
    assert sum(1 for r in report if r.table == "sentences") == sentences_too_long


def test_key_changes_reach_all_tables(spark, tmp_path):
    # Made-up store: article 10 moves to 12, article 30 is deleted, article 20 still has a sentence.
    tables = {
        "stored_abstracts": ([(10, "a"), (20, "b"), (30, "c")], "id bigint, title string"),
        "stored_links": ([(1, 10), (2, 30), (3, None)], "link_id bigint, abstract_id bigint"),
        "sentence_trees": ([(10, 0), (20, 0)], "abstract_id bigint, sentence_num int"),
        "stored_relations": ([(5, 10), (6, 10)], "relation_id bigint, abstract_id bigint"),
        "key_changes": ([(1, "abstracts", 10, 12, dt.datetime(2015, 1, 1)), (2, "abstracts", 30, None, dt.datetime(2015, 1, 1)),
                         (3, "abstracts", 20, None, dt.datetime(2015, 1, 1))],
                        "change_id bigint, table_name string, old_id bigint, new_id bigint, requested_at timestamp")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    base, out = str(tmp_path), str(tmp_path / "changed")
    assert rows_of(P.key_change_outcomes(spark, base)) == [
        (1, "updated", 1, 1, 1, 2), (2, "deleted", 1, 1, 0, 0), (3, "blocked", 0, 0, 0, 0)]
    P.write_key_changes(spark, base, P.resolved_key_changes(spark, base), out)
    changed = {name: rows_of(spark.read.parquet(f"{out}/{name}")) for name in P.CHANGED_TABLES}
    assert changed == {"stored_abstracts": [(12, "a"), (20, "b")], "stored_links": [(1, 12), (2, None), (3, None)],
                       "sentence_trees": [(12, 0), (20, 0)], "stored_relations": [(5, 12), (6, 12)]}


def test_new_term_lines_are_added_once(spark, tmp_path):
    # Made-up terms: a stored one with outer space, a repeat, a blank line, and another case.
    store = str(tmp_path / "store")
    spark.createDataFrame([(7, " aging ", True, None)], P.STORE_TABLES["terms"][0]).write.parquet(f"{store}/terms")
    lines = spark.createDataFrame([(1, "leptin, human "), (2, "aging"), (3, " "), (4, "Aging"), (5, "leptin, human")],
                                  "line_num bigint, term string")
    day = dt.date(2015, 7, 1)
    assert P.import_term_lines(spark, lines, store, day) == 2
    assert P.import_term_lines(spark, lines, store, day) == 0
    assert rows_of(spark.read.parquet(f"{store}/terms")) == [
        (7, " aging ", True, None), (8, "leptin, human", True, day), (9, "Aging", True, day)]
