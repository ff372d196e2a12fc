"""Readers of downloaded files: article XML files, evidence CSV files and term imports."""

import datetime as dt

from factloom.operators.terms import append_new_terms, import_terms
from factloom.plans import store as plans_store
from factloom.sources.articles import malformed_records, parse_records, read_article_files
from factloom.sources.evidence import accepted, classify_lines, read_evidence_files
from tests.conftest import rows_of

# Made-up fetch files: a prolog, a set element and several articles, one of them broken.
FETCH_A = """<?xml version="1.0" ?>
<!DOCTYPE PubmedArticleSet>
<PubmedArticleSet>
<PubmedArticle><MedlineCitation><PMID>10000001</PMID><Article><ArticleTitle>First <i>title</i>.</ArticleTitle>
<Abstract><AbstractText>p &lt; 0.05 here.</AbstractText></Abstract></Article></MedlineCitation></PubmedArticle>
<PubmedArticle><MedlineCitation><PMID>10000002</PMID><Article><ArticleTitle>Second</ArticleTitle></Article>
</MedlineCitation></PubmedArticle>
</PubmedArticleSet>
"""
FETCH_B = """<?xml version="1.0" ?>
<PubmedArticleSet><PubmedArticle><MedlineCitation><PMID>10000003</PMID><Article><ArticleTitle>Broken
</Article></MedlineCitation></PubmedArticle></PubmedArticleSet>
"""


def test_article_files_split_into_records(spark, tmp_path):
    folder = tmp_path / "fetch"
    folder.mkdir()
    (folder / "a.xml").write_text(FETCH_A, encoding="utf-8")
    (folder / "b.xml").write_text(FETCH_B, encoding="utf-8")
    records = read_article_files(spark, str(folder))
    assert records.count() == 3
    parsed = {(r.source_file, r.record_id): r for r in parse_records(records).collect()}
    by_pmid = {r.pmid: r for r in parsed.values() if r.status == "ok"}
    assert set(by_pmid) == {10000001, 10000002}
    assert by_pmid[10000001].title == "First title."
    assert by_pmid[10000001].abstract == "p < 0.05 here."
    assert sorted(r.status for r in parsed.values()) == ["malformed", "ok", "ok"]
    assert {r.source_file for r in parsed.values()} == {"a.xml", "b.xml"}


def test_evidence_files(spark, tmp_path):
    folder = tmp_path / "evidence"
    folder.mkdir()
    # Made-up evidence lines: a good one, a short one and one with a text time.
    (folder / "part-0.csv").write_text(
        '"1","bind","a ""b""","c","t, u","5"\n"2","bind","a"\n"3","bind","a","b","t","n/a"\n', encoding="utf-8")
    classified = classify_lines(read_evidence_files(spark, str(folder)))
    reasons = sorted((r.line, r.reason) for r in classified.select("line", "reason").collect())
    assert [r[1] for r in reasons] == [None, "width", "not_numeric"]
    good = accepted(classified).collect()
    assert [(g.pmid, g.subject, g.term, g.timestamp) for g in good] == [("1", 'a "b"', "t, u", 5)]


def test_term_import_appends_only_new_terms(spark):
    # Made-up term file lines, with outer spaces, a blank line and a repeat.
    lines = spark.createDataFrame([(" aging ",), ("",), ("insulin, glucose",), ("aging",)], "term string")
    imported = import_terms(lines, dt.date(2015, 1, 2))
    assert rows_of(imported) == [("aging", True, dt.date(2015, 1, 2)), ("insulin, glucose", True, dt.date(2015, 1, 2))]
    stored = spark.createDataFrame([("aging",)], "term string")
    assert [r.term for r in append_new_terms(imported, stored).collect()] == ["insulin, glucose"]


def test_record_ids_last_and_cut_records_cost_no_neighbour(spark, tmp_path):
    def record(pmid: str) -> str:
        return f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID></MedlineCitation></PubmedArticle>"

    files = {"a.xml": "<PubmedArticleSet>" + record("1") + "\n<PubmedArticle><MedlineCitation><PMID>9" + record("2") + "</PubmedArticleSet>",
             "b.xml": record("x") + record("3") * 200 + "<PubmedArticle><Medline"}
    for name, text in files.items():
        (tmp_path / name).write_text(text)

    def read(path) -> set:
        rows = parse_records(read_article_files(spark, str(path))).collect()
        assert len({(r.source_file, r.record_id) for r in rows}) == len(rows)
        return {(r.source_file, r.record_id, r.pmid, r.status) for r in rows}

    want = {("a.xml", 0, 1, "ok"), ("a.xml", 1, None, "malformed"), ("a.xml", 2, 2, "ok"), ("b.xml", 0, None, "no_id"),
            *(("b.xml", i, 3, "ok") for i in range(1, 201)), ("b.xml", 201, None, "malformed")}
    assert read(tmp_path) == read(tmp_path / "a.xml") | read(tmp_path / "b.xml") == want
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")  # several blocks for one file
    try:
        assert read(tmp_path) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_quarantine_keeps_the_records_of_every_load(spark, tmp_path):
    store = str(tmp_path / "store")
    for name in ("a.xml", "b.xml", "a.xml"):
        (tmp_path / name).write_text("<PubmedArticle><cut")
        records = parse_records(read_article_files(spark, str(tmp_path / name)))
        plans_store._append_new(spark, store, "quarantine", malformed_records(records))
    assert sorted(r.source_file for r in spark.read.parquet(store + "/quarantine").collect()) == ["a.xml", "b.xml"]
