"""Published formats round-trip, relation rendering, term files and the term and JSON streams."""

import datetime as dt
import os

from pyspark.sql import functions as F

from factloom.functions import text as FT
from factloom.operators import sinks
from factloom.plans import evidence as PE
from factloom.sources.evidence import EVIDENCE_FIELDS
from factloom.sources.terms import read_terms
from tests.conftest import rows_of

EVIDENCE = "pmid string, predicate string, subject string, obj string, term string, timestamp bigint"


def _evidence(spark, root):
    saved = PE.parse_evidence_lines(spark, os.path.join(root, "odd")).select(*EVIDENCE_FIELDS)
    # Made-up rows with quotes, commas, line breaks and non-ASCII text inside values.
    tricky = spark.createDataFrame([("1", "bind", 'say "hi"', "a,b", "term, with comma", 0),
                                    ("2", "block", "line\nbreak", "β-cell", "it's", 1420070400000)], EVIDENCE)
    return saved.unionByName(tricky)


def test_csv_round_trip(spark, root, tmp_path):
    ev = _evidence(spark, root)
    path = str(tmp_path / "csv")
    sinks.write_evidence_csv(ev, path)
    back = spark.read.csv(path, schema=EVIDENCE, quote='"', escape='"', multiLine=True, header=False)
    assert rows_of(back) == rows_of(ev)
    first = spark.read.text(path).where(F.col("value").startswith('"1"')).first().value
    assert first == '"1","bind","say ""hi""","a,b","term, with comma","0"'


def test_json_round_trip(spark, root, tmp_path):
    ev = _evidence(spark, root)
    path = str(tmp_path / "json")
    sinks.write_evidence_json(ev, path)
    back = spark.read.schema(", ".join(f"{c} string" for c in EVIDENCE_FIELDS)).json(path) \
        .withColumn("timestamp", F.col("timestamp").cast("bigint"))
    assert rows_of(back) == rows_of(ev)
    assert all('"timestamp":"' in r.value for r in spark.read.text(path).collect())


def test_outbox_and_audit(spark, root, tmp_path):
    ev = _evidence(spark, root)
    sinks.write_outbox(ev, str(tmp_path / "outbox"))
    sinks.write_audit(ev, None, str(tmp_path / "audit"))
    out = spark.read.parquet(str(tmp_path / "outbox"))
    assert out.count() == ev.where(F.col("predicate").isin(*FT.DEFAULT_ALLOWED_PREDICATES)).count()
    assert spark.read.parquet(str(tmp_path / "audit" / "evidence")).count() == ev.count()
    msg = out.where("pmid = '2'").first().message
    assert msg == "True or false? block(#LineBreak, #Cell) http://www.ncbi.nlm.nih.gov/pubmed/2 #ItS"


def test_relation_columns(spark):
    rel = "struct<predicate:string,args:array<string>>"
    df = spark.createDataFrame([(("take", ["man"]), ("off", ["man", "", "dog"]))], f"a {rel}, b {rel}")
    merged = df.select(FT.merge_relations(F.col("a"), F.col("b")).alias("m")).first().m
    assert merged.predicate == "take off" and list(merged.args) == ["man", "dog"]
    shown = df.select(FT.show_relations(F.array("a", "b")).alias("s")).first().s
    assert shown == "<relation:take(<literal:man>)>\n<relation:off(<literal:man>, <literal:>, <literal:dog>)>"
    day = spark.createDataFrame([(dt.date(2014, 2, 3),)], "d date")
    row = day.select(FT.epoch_millis(F.col("d")).alias("ms")).select("ms", FT.spell_start(F.col("ms")).alias("s")).first()
    assert row.ms == 1391385600000 and row.s == "2014-02-03T00:00:00"


def test_term_file_lines_are_verbatim(spark, tmp_path):
    folder = tmp_path / "terms"
    folder.mkdir()
    # A made-up term list with commas and apostrophes inside terms.
    (folder / "list.txt").write_text("aging\nAlzheimer's disease\ninsulin, glucose\n")
    got = sorted(r.term for r in read_terms(spark, str(folder)).collect())
    assert got == ["Alzheimer's disease", "aging", "insulin, glucose"]
