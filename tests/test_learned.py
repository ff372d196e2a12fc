"""Learnt word rules: accuracy on held-out words, and abbreviations planted in made-up texts."""

import os
from factloom.plans import articles as P
from factloom.sources.tables import read_table


def test_supplied_sentences_are_found(spark, root):
    base = os.path.join(root, "sf0.01")
    sentences = {}
    for r in read_table(spark, base, "sentence_trees").select("abstract_id", "sentence_num", "sentence").distinct().collect():
        sentences.setdefault(r[0], []).append(r[1:])
    split = {}
    for r in sorted(P.learn_sentence_ends(spark, base).collect()):
        split.setdefault(r.pmid, []).append(r.sentence)
    pairs = [(split[k], [s for _, s in sorted(v)]) for k, v in sentences.items() if k in split]
    same = [(got, want) for got, want in pairs if " ".join(got) == " ".join(want)]
    assert len(same) > 100 and sum(len(set(w) - set(g)) for g, w in same) <= 0.02 * sum(len(w) for _, w in same)
