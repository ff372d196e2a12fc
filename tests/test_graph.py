"""Walks over the evidence graph, against exact solutions on small graphs."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from factloom.operators import graph as G
from factloom.plans import evidence as PE
from tests.conftest import assert_same, rows_of


def edges_of(spark, pairs):
    edges = spark.createDataFrame(pairs, "src string, dst string")
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct(), edges


def exact_scores(names, pairs, follow=0.85):
    n, at = len(names), {name: i for i, name in enumerate(names)}
    step = np.zeros((n, n))
    for a, b in pairs:
        step[at[b], at[a]] += 1
    out = step.sum(0)
    step = np.where(out > 0, follow * step / np.maximum(out, 1) + (1 - follow) / n, 1 / n)
    solution = np.linalg.lstsq(np.vstack([step - np.eye(n), np.ones(n)]), np.append(np.zeros(n), 1), rcond=None)[0]
    return dict(zip(names, solution))


def test_importance_equals_the_exact_solution(spark):
    rng = random.Random(1)
    # Parallel links, links to itself, dead ends, a loop that is hard to leave, and a hub.
    pairs = [(rng.choice("abcdef"), rng.choice("abcdefgh")) for _ in range(30)] + [("a", "a")] * 3
    pairs += [("x", "y"), ("y", "x"), ("", "x"), ("z", "z"), *((f"n{i}", "hub") for i in range(40))]
    nodes, edges = edges_of(spark, pairs)
    got = {r.id: r.score for r in G.entity_importance(nodes, edges).collect()}
    want = exact_scores(sorted(got), pairs)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[k] / want[k] - 1) < 1e-3 for k in want)


def test_distance_to_terms(spark):
    chain = [(f"c{i}", f"c{i + 1}") for i in range(12)]
    nodes, edges = edges_of(spark, [("Aging", "aging"), ("b", "Aging"), ("b", "IL-6"), ("aging", "c0"), *chain, ("p", "q"), ("b", "b")])
    terms = spark.createDataFrame([(" aging", True), ("il-6 ", True), ("p", False), (" ", True)], "term string, search boolean")
    got = {r.id: (r.distance, r.nearest) for r in G.distance_to_terms(nodes, edges, terms).collect()}
    assert got == {"Aging": (0, "Aging"), "aging": (0, "aging"), "IL-6": (0, "IL-6"), "b": (1, "Aging"), "p": (None, None),
                   "q": (None, None), **{f"c{i}": (i + 1, "aging") for i in range(13)}}


@pytest.mark.parametrize("most", [3, 1000])
def test_hubs_are_split_without_losing_paths(spark, most):
    pairs = [(f"s{i}", "hub") for i in range(11)] + [("hub", f"t{i}") for i in range(7)] + [("s0", "m"), ("m", "t0")]
    paths = sorted((a, d) for a, b in pairs for c, d in pairs if b == c)
    assert rows_of(G._paths_of_two(edges_of(spark, pairs)[1], most)) == paths


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_evidence_jobs(spark, root, folder):
    base = os.path.join(root, folder)
    assert_same(PE.conflicting_evidence(spark, base), base, PE.CONFLICTING_EVIDENCE_SQL)
    assert_same(PE.indirect_links(spark, base), base, PE.INDIRECT_LINKS_SQL)
    scores = PE.entity_importance(spark, base)
    assert scores.count() == PE.evidence_graph_nodes(spark, base).count()
