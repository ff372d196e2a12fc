"""Tree route: hand-written trees with their expected relations, statuses and leaf tokens."""

import pytest
from factloom.operators import trees as TR
from tests.conftest import rows_of

# Hand-written binarised trees (not parser output) and the relations the rules give.
TREES = [
    ("(ROOT (S (@S (NP (DT The) (NN man)) (VP (VBZ walks) (NP (DT the) (NN dog)))) (. .)))",
     "walk(man, dog)"),
    ("(ROOT (S (@S (NP (DT The) (NN man)) (VP (VBZ has) (VP (VBN taken) (PRT (RP off))))) (. .)))",
     "take off(man)"),
    ("(ROOT (S (@S (NP (NP (DT That) (NN type)) (PP (IN of) (NP (NN man)))) (VP (VBD took) (NP (DT the) (NN dog))))"
     " (. .)))", "take(man type, dog)"),
    ("(ROOT (S (@S (NP (NP (DT The) (NN man)) (PRN (@PRN (-LRB- -LRB-) (NP (NNS monkeys))) (-RRB- -RRB-)))"
     " (VP (VBD walked))) (. .)))", "walk(man); walk(monkey)"),
    ("(ROOT (S (@S (NP (DT The) (NN study)) (VP (VBZ suggests) (SBAR (IN that) (S (NP (NN insulin))"
     " (VP (VBZ blocks) (NP (NN hunger))))))) (. .)))", "suggest(study); block(insulin, hunger)"),
    ("(ROOT (S (@S (NP (@NP (NN Leptin) (CC and)) (NN insulin)) (VP (VBP regulate) (NP (@NP (NN hunger) (CC and))"
     " (NN growth)))) (. .)))",
     "regulate(leptin, hunger); regulate(insulin, hunger); regulate(leptin, growth); regulate(insulin, growth)"),
    ("(ROOT (S (@S (NP (PRP It)) (VP (VBZ inhibits) (NP (NN growth)))) (. .)))", "inhibit(growth)"),
    ("(ROOT (S (@S (NP (NN Leptin)) (VP (@VP (VBZ does) (RB not)) (VP (VB inhibit) (NP (NN growth))))) (. .)))",
     "do(leptin); inhibit(leptin, growth)"),
    ("(ROOT (S (@S (NP (NN Leptin)) (VP (VBZ acts) (PP (IN by) (S (VP (VBG blocking) (NP (NN hunger)))))))"
     " (. .)))", "block(leptin, hunger)"),
    ("(ROOT (S (NP (NN Leptin)) (VP (VBZ inhibits) (NP (NN growth))) (. .)))", "inhibit(leptin, growth)"),
]
# Made-up word table for the trees above.
LEXICON = [("walks", "VBZ", "walk"), ("taken", "VBN", "take"), ("took", "VBD", "take"),
           ("monkeys", "NNS", "monkey"), ("walked", "VBD", "walk"), ("suggests", "VBZ", "suggest"),
           ("blocks", "VBZ", "block"), ("regulate", "VBP", "regulate"), ("inhibits", "VBZ", "inhibit"),
           ("does", "VBZ", "do"), ("acts", "VBZ", "act"), ("blocking", "VBG", "block"), ("has", "VBZ", "have")]
SCHEMA = "abstract_id bigint, sentence_num int, sentence string, parse_tree string"


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, tag string, lemma string")


def _render(df):
    got = {}
    for r in df.orderBy("abstract_id", "relation_num").collect():
        if r.relation_num is not None:
            got.setdefault(r.abstract_id, []).append(f"{r.predicate}({', '.join(r.args)})")
    return {k: "; ".join(v) for k, v in got.items()}


def test_tree_tokens_and_lemmas(spark, lexicon):
    rows = [(1, 0, "The man (monkeys) walked.", TREES[3][0]), (1, 0, "The man (monkeys) walked.", TREES[3][0])]
    tokens = TR.tree_tokens(spark.createDataFrame(rows, SCHEMA))
    got = [(r.tag, r.token) for r in tokens.orderBy("pos").collect()]
    assert got == [("DT", "The"), ("NN", "man"), ("-LRB-", "-LRB-"), ("NNS", "monkeys"), ("-RRB-", "-RRB-"),
                   ("VBD", "walked"), (".", ".")]
    lemmas = [r.lemma for r in TR.lemmatize_tokens(tokens, lexicon).orderBy("pos").collect()]
    assert lemmas == ["the", "man", "(", "monkey", ")", "walk", "."]


def test_audit_holds_all_relations_and_failures(spark, root):
    from factloom.plans import extraction
    base = f"{root}/odd"
    audit = extraction.extraction_audit(spark, base)
    found = extraction.extract_from_trees(spark, base)
    key = ["abstract_id", "sentence_num"]
    assert rows_of(audit.where("status = 'ok'").select(*key, "relation_num", "predicate", "args")) == \
        rows_of(found.where("relation_num IS NOT NULL").select(*key, "relation_num", "predicate", "args"))
    assert rows_of(audit.where("status <> 'ok'").select(*key, "status")) == rows_of(extraction.rejected_sentences(spark, base))
