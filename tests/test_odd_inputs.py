"""Inputs that once lost rows or ended a job. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from factloom.operators.ranking import rank_within
from factloom.operators.store import resolve_key_changes
from factloom.sources.articles import parse_records
from factloom.sources.evidence import classify_lines


def test_ids_are_dense_with_extra_columns(spark):
    rows = spark.range(0, 300_003, 1, 7).withColumn("k", F.xxhash64("id")).withColumn("wide", F.sha2(F.col("id").cast("string"), 256))
    got = rank_within(rows, [], ["k"], "n").agg(F.count("*"), F.countDistinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (300_003, 300_003, 1, 300_003)


def test_long_and_empty_csv_fields(spark):
    long = "x" * 20_000
    lines = [f'"1","p","{long}","o","t","5"', ',"b","c","d","e","5"', '"1","p","s","o","t","99999999999999999999999"',
             '"1","p","a ""b"" c","o","t","0"', '"1","p"']
    got = classify_lines(spark.createDataFrame([(i, "f", x) for i, x in enumerate(lines)], "line_id long, file_name string, line string"))
    assert [r.reason for r in got.orderBy("line_id").collect()] == [None, "not_numeric", "not_numeric", None, "width"]


def test_article_records_with_odd_markup(spark):
    def article(pmid, section="<AbstractText>a</AbstractText>", after=""):
        return (f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID><Article><ArticleTitle>t</ArticleTitle>"
                f"<Abstract>{section}</Abstract></Article></MedlineCitation></PubmedArticle>{after}")

    xml = [article(1, '<AbstractText Label="P > 0.05">kept</AbstractText>'), article(2, after="text"), article(3, after="<x/>"),
           article("9" * 30), article(5, after="\n")]
    now = dt.datetime(2014, 1, 1)
    rows = spark.createDataFrame([(i, "f", now, x) for i, x in enumerate(xml)],
                                 "record_id long, source_file string, fetched_at timestamp, xml string")
    got = parse_records(rows).orderBy("record_id").select("status", "abstract").collect()
    assert [tuple(r) for r in got] == [("ok", "kept"), ("malformed", None), ("malformed", None), ("no_id", None), ("ok", "a")]


def test_superseded_changes_claim_no_id(spark):
    day = dt.datetime(2014, 1, 1)
    rows = [(1, "abstracts", 10, 99, day), (2, "abstracts", 40, 99, day + dt.timedelta(1)), (3, "abstracts", 10, 12, day + dt.timedelta(2))]
    changes = spark.createDataFrame(rows, "change_id long, table_name string, old_id long, new_id long, requested_at timestamp")
    got = resolve_key_changes(changes, spark.createDataFrame([(10,), (40,)], "id long"), spark.createDataFrame([], "abstract_id long"))
    assert {r.change_id: r.action for r in got.collect()} == {1: "superseded", 2: "update", 3: "update"}
