"""The trained tagger: held-out accuracy, and the best path against all paths of short sentences."""

import itertools
import os
import random
from collections import Counter, defaultdict

import pytest

from factloom.operators import tagger as T
from factloom.operators import text
from factloom.plans import extraction as P
from factloom.sources.tables import read_table
from tests.conftest import rows_of


def usual_tags(rows):
    """How many tokens get their tag if each takes the one it mostly has in other groups of articles."""
    seen = defaultdict(Counter)
    for r in rows:
        for group in range(5):
            if group != r.abstract_id % 5:
                seen[group, r.token][r.tag] += 1
    return sum(r.tag == (min(seen[r.abstract_id % 5, r.token].items(), key=lambda t: (-t[1], t[0]))[0]
                         if (r.abstract_id % 5, r.token) in seen else "NN") for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_unseen_articles(spark, root, folder):
    base = os.path.join(root, folder)
    rows = P.train_tagger(spark, base).collect()
    leaves = rows_of(P.tree_tokens(spark, base).select("abstract_id", "sentence_num", "pos", "token", "tag"))
    assert sorted(tuple(r)[:5] for r in rows) == leaves
    right = sum(r.tag == r.predicted for r in rows)
    assert right >= usual_tags(rows)
    if len(rows) < 10_000:
        return
    # With that many tokens to learn from, it beats the fixed tag rules, which know the whole word table.
    tokens = spark.createDataFrame([tuple(r)[:4] for r in rows], "abstract_id long, sentence_num int, pos int, token string")
    ruled = {(r.abstract_id, r.sentence_num, r.pos): r.tag for r in
             text.tag_tokens(tokens, read_table(spark, base, "lexicon")).collect()}
    assert right > sum(ruled[r.abstract_id, r.sentence_num, r.pos] == r.tag for r in rows)


def test_best_path_equals_trying_all_paths():
    rng = random.Random(5)
    tags = ["A", "B", "C"]
    for _ in range(200):
        order = T.TagOrder([(p, t, rng.randint(1, 9)) for p in ["", *tags] for t in tags if rng.random() < 0.8] or [("", "A", 1)])
        own = [rng.sample(sorted(order.tags), rng.randint(1, len(order.tags))) for _ in range(rng.randint(1, 5))]
        counts = [[rng.randint(1, 9) for _ in o] for o in own]

        def cost(path):
            return sum(order.cost(p, t) - T.math.log(n[o.index(t)] / sum(n)) for p, t, o, n in zip(["", *path], path, own, counts))

        assert cost(order.best(own, counts)) == pytest.approx(min(map(cost, itertools.product(*own))))


def test_small_and_empty_inputs(spark):
    # Made-up tokens: "run" is a noun behind "the", else a verb.
    schema = "tagger int, abstract_id long, sentence_num int, pos int, token string, tag string"
    sentences = [[("the", "DT"), ("run", "NN")], [("they", "PRP"), ("run", "VB")], [("the", "DT"), ("walking", "NN")]] * 3
    leaves = spark.createDataFrame([(0, i, 0, j, *t) for i, s in enumerate(sentences) for j, t in enumerate(s)], schema)
    tokens = spark.createDataFrame([(0, 1, 0, 0, "they"), (0, 1, 0, 1, "run"), (0, 2, 0, 0, "the"), (0, 2, 0, 1, "run"),
                                    (0, 3, 0, 0, "the"), (0, 3, 0, 1, "talking"), (0, 4, 0, 0, "…"), (1, 5, 0, 0, "run")],
                                   "tagger int, abstract_id long, sentence_num int, pos int, token string")
    got = {(r.abstract_id, r.pos): r.predicted for r in T.tag_sentences(tokens, T.train_taggers(leaves)).collect()}
    assert [got[k] for k in ((1, 0), (1, 1), (2, 0), (2, 1), (3, 1), (5, 0))] == ["PRP", "VB", "DT", "NN", "NN", None]
    assert got[4, 0] in {"DT", "NN", "PRP", "VB"}
    nothing = T.train_taggers(leaves.where("false"))
    assert {r.predicted for r in T.tag_sentences(tokens, nothing).collect()} == {None}
    assert T.tag_sentences(tokens.where("false"), nothing).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sentences_without_trees_get_tags(spark, root, folder):
    base = os.path.join(root, folder)
    rows = P.tag_unparsed_sentences(spark, base).collect()
    want = {(r.abstract_id, r.sentence_num) for r in P.malformed_trees(spark, base).collect() if (r.sentence or "").strip()}
    assert {(r.abstract_id, r.sentence_num) for r in rows} == want and all(r.tag for r in rows)
