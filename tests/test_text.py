"""Text route: golden sentences, agreement with the tree route, and plan shape."""

import os

import pytest
from pyspark.sql import functions as F
from factloom.operators import text as T
from factloom.plans import text as P
from factloom.sources.tables import read_table
from tests.conftest import rows_of

# Sentences with the relations a parser-based extraction gives; the word table below is
# made up for the test and covers their words.
GOLDEN = [
    ("The Toronto monkeys can walk.", "walk(toronto monkey)"),
    ("The man was freely sleeping.", "sleep(man)"),
    ("The man has taken off.", "take off(man)"),
    ("That type of man took the dog.", "take(man type, dog)"),
    ("The man can walk the dog and can eat.", "walk(man, dog); eat(man)"),
    ("The man, if the man can see, can walk the dog.", "see(man); walk(man, dog)"),
    ("The man, if the man can see, and if the man can walk, can walk the dog.",
     "see(man); walk(man); walk(man, dog)"),
    ("If the man can walk, the dog can walk.", "walk(man); walk(dog)"),
    ("Age disease progression depends on the critical and crucial health balance.",
     "depend(age disease progression, health balance)"),
    ("The man can talk about the cat.", "talk(man, cat)"),
    ("Disease progression with aging undoubtedly depends on the critical and crucial health balance.",
     "depend(age progression, health balance)"),
    ("Age disease progression that can worsen also depends on the critical, highly crucial health balance.",
     "worsen(age disease progression); depend(age disease progression, health balance)"),
    ("Age disease progression, which is unfortunate, also depends on the critical, highly crucial "
     "health balance.", "be(age disease progression); depend(age disease progression, health balance)"),
    ("That type, kind, and class of man and dog can walk the cat, the elephant and the fox.",
     "walk(type, cat); walk(kind, cat); walk(man class, cat); walk(dog class, cat); walk(type, elephant); "
     "walk(kind, elephant); walk(man class, elephant); walk(dog class, elephant); walk(type, fox); "
     "walk(kind, fox); walk(man class, fox); walk(dog class, fox)"),
    ("The study suggests that the man can walk the dog.", "suggest(study); walk(man, dog)"),
    ("The man, the dog as well as the cat can walk.", "walk(man); walk(dog); walk(cat)"),
    ("The man (monkeys) walked.", "walk(man); walk(monkey)"),
    ("A total of 66 women participated in the study.", "participate(66 woman total, study)"),
    ("The induction of PSA expression in damaged adult tissues could help them rebuild by creating "
     "conditions permissive for architectural remodeling.",
     "create(adult tissue psa expression induction, condition); "
     "create(adult tissue psa expression induction, remodel)"),
    ("This possibility has been explored in two contexts: axon regeneration and endogenous neural "
     "precursor recruitment.", "explore(possibility, two context); explore(possibility, axon regeneration); "
     "explore(possibility, precursor recruitment)"),
]
# Two goldens depend on a parser's attachment choices that chunking cannot recover.
EXPECTED_MISSES = {10, 18}

LEXICON = [
    ("monkeys", "NNS", "monkey"), ("man", "NN", "man"), ("walk", "VB", "walk"),
    ("sleeping", "VBG", "sleep"), ("taken", "VBN", "take"), ("off", "RP", "off"), ("type", "NN", "type"),
    ("took", "VBD", "take"), ("dog", "NN", "dog"), ("eat", "VB", "eat"), ("see", "VB", "see"),
    ("age", "NN", "age"), ("disease", "NN", "disease"), ("progression", "NN", "progression"),
    ("depends", "VBZ", "depend"), ("critical", "JJ", "critical"), ("crucial", "JJ", "crucial"),
    ("health", "NN", "health"), ("balance", "NN", "balance"), ("talk", "VB", "talk"), ("cat", "NN", "cat"),
    ("aging", "NN", "age"), ("undoubtedly", "RB", "undoubtedly"), ("worsen", "VB", "worsen"),
    ("unfortunate", "JJ", "unfortunate"), ("highly", "RB", "highly"), ("kind", "NN", "kind"),
    ("class", "NN", "class"), ("elephant", "NN", "elephant"), ("fox", "NN", "fox"), ("study", "NN", "study"),
    ("suggests", "VBZ", "suggest"), ("well", "RB", "well"), ("walked", "VBD", "walk"), ("total", "NN", "total"),
    ("women", "NNS", "woman"), ("participated", "VBD", "participate"), ("induction", "NN", "induction"),
    ("expression", "NN", "expression"), ("damaged", "JJ", "damaged"), ("adult", "JJ", "adult"),
    ("tissues", "NNS", "tissue"), ("help", "VB", "help"), ("rebuild", "VB", "rebuild"),
    ("creating", "VBG", "create"), ("conditions", "NNS", "condition"), ("permissive", "JJ", "permissive"),
    ("architectural", "JJ", "architectural"), ("remodeling", "NN", "remodel"),
    ("possibility", "NN", "possibility"), ("explored", "VBN", "explore"), ("contexts", "NNS", "context"),
    ("axon", "NN", "axon"), ("regeneration", "NN", "regeneration"), ("endogenous", "JJ", "endogenous"),
    ("neural", "JJ", "neural"), ("precursor", "NN", "precursor"), ("recruitment", "NN", "recruitment"),
    ("freely", "RB", "freely"), ("two", "CD", "two"),
]


def _render(df):
    got = {}
    for r in df.orderBy("abstract_id", "relation_num").collect():
        if r.predicate is not None:
            got.setdefault(r.abstract_id, []).append(f"{r.predicate}({', '.join(r.args)})")
    return {k: "; ".join(v) for k, v in got.items()}


@pytest.fixture(scope="module")
def golden_frames(spark):
    sents = spark.createDataFrame([(i, 0, s, None) for i, (s, _) in enumerate(GOLDEN)],
                                  "abstract_id bigint, sentence_num int, sentence string, parse_tree string")
    lex = spark.createDataFrame(LEXICON, "word string, tag string, lemma string")
    return sents, lex


def test_golden_sentences(golden_frames):
    sents, lex = golden_frames
    got = _render(T.extract_from_text(sents, lex))
    passed = {i for i, (_, want) in enumerate(GOLDEN) if got.get(i, "") == want}
    assert passed == set(range(len(GOLDEN))) - EXPECTED_MISSES


def test_stages(golden_frames, spark):
    sents, lex = golden_frames
    tokens = T.tokenize(sents.where("abstract_id = 16"))
    assert [r.token for r in tokens.orderBy("pos").collect()] == \
        ["The", "man", "-LRB-", "monkeys", "-RRB-", "walked", "."]
    units = T.units(T.tag_tokens(T.tokenize(sents), lex))
    verbs = {(r.abstract_id, r.predicate) for r in T.verb_groups(units).collect()}
    assert (1, "sleep") in verbs and (2, "take off") in verbs
    phrases = {(r.abstract_id, r.phrase) for r in T.noun_phrases(units).collect()}
    assert (0, "toronto monkey") in phrases and (8, "age disease progression") in phrases
    structured = T.structure(units)
    lists = rows_of(T.argument_lists(structured).where("abstract_id = 13"))
    assert [r[4] for r in lists] == ["type", "kind", "class", "man", "dog", "cat", "elephant", "fox"]
    attached = rows_of(T.attach_modifiers(structured).where("abstract_id = 13").select("chain", "item_num", "phrase"))
    assert [r[2] for r in attached][:4] == ["type", "kind", "man class", "dog class"]


def test_coordinated_clauses(spark):
    # Made-up sentences: two clauses joined by a conjunction, and a subject list before one verb.
    sents = spark.createDataFrame([(1, 0, "Leptin binds insulin and ghrelin inhibits growth.", None),
                                   (2, 0, "Leptin, insulin and ghrelin inhibit growth.", None)],
                                  "abstract_id bigint, sentence_num int, sentence string, parse_tree string")
    lex = spark.createDataFrame([("binds", "VBZ", "bind"), ("inhibits", "VBZ", "inhibit"),
                                 ("inhibit", "VB", "inhibit"), ("growth", "NN", "growth"),
                                 ("leptin", "NN", "leptin"), ("insulin", "NN", "insulin"),
                                 ("ghrelin", "NN", "ghrelin")], "word string, tag string, lemma string")
    got = _render(T.extract_from_text(sents, lex))
    assert got == {1: "bind(leptin, insulin); inhibit(ghrelin, growth)",
                   2: "inhibit(leptin, growth); inhibit(insulin, growth); inhibit(ghrelin, growth)"}


def test_pronoun_subject_and_no_verb(spark):
    # Made-up sentences: a pronoun subject leaves one argument; a heading has no verb.
    sents = spark.createDataFrame([(1, 0, "It inhibits growth.", None), (2, 0, "Background.", None),
                                   (3, 0, "", None)],
                                  "abstract_id bigint, sentence_num int, sentence string, parse_tree string")
    lex = spark.createDataFrame([("inhibits", "VBZ", "inhibit"), ("growth", "NN", "growth")],
                                "word string, tag string, lemma string")
    out = {(r.abstract_id, r.status, r.predicate, tuple(r.args or ())) for r in
           T.extract_from_text(sents, lex).collect()}
    assert out == {(1, "ok", "inhibit", ("growth",)), (2, "no_match", None, ()), (3, "no_match", None, ())}


def test_result_independent_of_partitioning(spark, root):
    base = os.path.join(root, "odd")
    one = P.extract_from_text(spark, base)
    sentences = read_table(spark, base, "sentence_trees").repartition(7, F.rand(3))
    many = T.extract_from_text(sentences.select("abstract_id", "sentence_num", "sentence", "parse_tree"),
                               read_table(spark, base, "lexicon"))
    assert rows_of(one) == rows_of(many)


def test_single_shuffle(spark, root):
    df = P.extract_from_text(spark, os.path.join(root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning") <= 1


def test_clauses_are_sorted_once(spark):
    """Binding gathers each sentence once and sorts no rows of its own."""
    sentences = spark.createDataFrame([(1, 0, "X binds Y.", None)], "abstract_id long, sentence_num int, sentence string, parse_tree string")
    lexicon = spark.createDataFrame([("binds", "VBZ", "bind")], "word string, tag string, lemma string")
    structured = T.structure(T.units(T.tag_tokens(T.tokenize(T.prepare_sentences(sentences)), lexicon)))

    def steps(df, name):
        return df._jdf.queryExecution().optimizedPlan().toString().count(name), df._jdf.queryExecution().executedPlan().toString().count("Sort [")

    aggregates, _ = steps(structured, "Aggregate [")
    gathered, sorts = steps(T.elements(structured), "Aggregate [")
    assert gathered == aggregates + 1
    assert steps(T.bind_arguments(structured), "Aggregate [") == (gathered, sorts)


def test_units_and_bindings_need_no_windows(spark):
    """Grouping tokens into units and binding verbs work on whole sentences, without window passes over their rows."""
    sentences = spark.createDataFrame([(1, 0, "X binds Y.", None)], "abstract_id long, sentence_num int, sentence string, parse_tree string")
    lexicon = spark.createDataFrame([("binds", "VBZ", "bind")], "word string, tag string, lemma string")

    def windows(df):
        return df._jdf.queryExecution().optimizedPlan().toString().count("Window [")

    tagged = T.tag_tokens(T.tokenize(T.prepare_sentences(sentences)), lexicon)
    units = T.units(tagged)
    structured = T.structure(units)
    assert windows(units) == windows(tagged) > 0
    assert windows(T.bind_arguments(structured)) == windows(structured)
