"""Saved evidence lines: parsing, formats, statistics and the graph."""

import csv
import glob
import io
import json
import os
import xml.etree.ElementTree as ET

import pytest

from factloom.operators import graph as G
from factloom.plans import evidence as P
from tests.conftest import assert_same, rows_of

CASES = [
    (P.parse_evidence_lines, P.PARSE_EVIDENCE_LINES_SQL),
    (P.evidence_rejects, P.EVIDENCE_REJECTS_SQL),
    (P.allowed_evidence, P.ALLOWED_EVIDENCE_SQL),
    (P.predicate_frequency, P.PREDICATE_FREQUENCY_SQL),
    (P.statement_support, P.STATEMENT_SUPPORT_SQL),
    (P.top_statements_saved, P.TOP_STATEMENTS_SAVED_SQL),
    (P.entity_mentions, P.ENTITY_MENTIONS_SQL),
    (P.evidence_graph_edges, P.EVIDENCE_GRAPH_EDGES_SQL),
    (P.evidence_graph_nodes, P.EVIDENCE_GRAPH_NODES_SQL),
    (P.graph_edge_weights, P.GRAPH_EDGE_WEIGHTS_SQL),
    (P.entity_degree, P.ENTITY_DEGREE_SQL),
    (P.evidence_csv, P.EVIDENCE_CSV_SQL),
    (P.indirect_links, P.INDIRECT_LINKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, folder, job, sql):
    base = os.path.join(root, folder)
    assert_same(job(spark, base), base, sql)


def _python_parse(lines):
    ok, bad = {}, {}
    for line_id, line in lines:
        fields = next(csv.reader([line]))
        if len(fields) != 6:
            bad[line_id] = "width"
        elif not (fields[0].isdigit() and fields[5].isdigit()):
            bad[line_id] = "not_numeric"
        else:
            ok[line_id] = (*fields[:5], int(fields[5]))
    return ok, bad


def test_parse_agrees_with_csv_module(spark, root):
    base = os.path.join(root, "odd")
    lines = [(r.line_id, r.line) for r in spark.read.parquet(f"{base}/evidence_lines.parquet").collect()]
    ok, bad = _python_parse(lines)
    got_ok = {r[0]: tuple(r[1:]) for r in rows_of(P.parse_evidence_lines(spark, base))}
    got_bad = {r[0]: r[3] for r in rows_of(P.evidence_rejects(spark, base))}
    assert got_ok == ok
    assert got_bad == bad


def test_odd_lines(spark):
    # Made-up lines: doubled quotes, a comma inside a term, a short row, a bad time.
    rows = [(1, "f", '"1","inhibit","a ""b""","c","x, y","5"'),
            (2, "f", '"1","inhibit","a","c"'),
            (3, "f", '"1","inhibit","a","c","t","n/a"'),
            (4, "f", '"PMID1","inhibit","a","c","t","0"'),
            (5, "f", '"2","block","","","","0"')]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line string")
    from factloom.sources.evidence import classify_lines, accepted, rejects
    c = classify_lines(lines)
    assert rows_of(accepted(c)) == [(1, "1", "inhibit", 'a "b"', "c", "x, y", 5),
                                    (5, "2", "block", "", "", "", 0)]
    assert [(r[0], r[3]) for r in rows_of(rejects(c))] == [(2, "width"), (3, "not_numeric"), (4, "not_numeric")]


def test_json_and_csv_round_trip(spark, root):
    base = os.path.join(root, "sf0.001")
    ev = {r[0]: tuple(r[1:]) for r in rows_of(P.parse_evidence_lines(spark, base))}
    for line_id, text in rows_of(P.evidence_json(spark, base)):
        obj = json.loads(text)
        assert list(obj) == ["pmid", "predicate", "subject", "obj", "term", "timestamp"]
        assert all(isinstance(v, str) for v in obj.values())
        assert (*list(obj.values())[:5], int(obj["timestamp"])) == ev[line_id]
    for line_id, text in rows_of(P.evidence_csv(spark, base)):
        fields = next(csv.reader(io.StringIO(text)))
        assert (*fields[:5], int(fields[5])) == ev[line_id]


def _components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        low = min(members, key=lambda s: s.encode())
        for m in members:
            out[m] = (low, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_union_find(spark, root, folder):
    base = os.path.join(root, folder)
    edges = [(r[1], r[2]) for r in rows_of(P.evidence_graph_edges(spark, base))]
    nodes = [r[0] for r in rows_of(P.evidence_graph_nodes(spark, base))]
    want = _components(edges, nodes)
    got = {r[0]: (r[1], r[2]) for r in rows_of(P.entity_components(spark, base))}
    assert got == want


def test_components_on_a_long_path(spark):
    # A made-up chain graph, the slowest shape for label propagation.
    names = [f"n{i:03d}" for i in range(60)]
    ev = spark.createDataFrame([(names[i + 1], names[i]) for i in range(59)] + [("x", "y"), ("z", "z")],
                               "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in names + ["x", "y", "z"]], "id string")
    got = {r[0]: (r[1], r[2]) for r in G.connected_components(spark, nodes, ev).collect()}
    assert got["n059"] == ("n000", 60) and got["x"] == ("x", 2) and got["z"] == ("z", 1)


def test_gexf_is_well_formed(spark, root, tmp_path):
    base = os.path.join(root, "sf0.001")
    out = str(tmp_path / "graph")
    P.write_evidence_graph(spark, base, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(out + "/part-*")))
    doc = ET.fromstring(text)
    ns = {"g": "http://www.gexf.net/1.2draft"}
    edges = doc.findall(".//g:edge", ns)
    nodes = doc.findall(".//g:node", ns)
    assert len(edges) == P.evidence_graph_edges(spark, base).count()
    assert len(nodes) == P.evidence_graph_nodes(spark, base).count()
    assert {a.get("for") for a in edges[0].findall(".//g:attvalue", ns)} == {"0", "1"}


def test_gexf_lines_form_the_document(spark, root):
    base = os.path.join(root, "odd")
    lines = [r.line for r in P.evidence_gexf(spark, base).orderBy("section", "key").collect()]
    doc = ET.fromstring("\n".join(lines))
    ns = {"g": "http://www.gexf.net/1.2draft"}
    assert len(doc.findall(".//g:node", ns)) == P.evidence_graph_nodes(spark, base).count()
    assert len(doc.findall(".//g:edge", ns)) == P.evidence_graph_edges(spark, base).count()
