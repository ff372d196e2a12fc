"""The stored word index: equal to plain counts, extended by loads, and searched in place of the texts."""

import os
import re

import pytest

from factloom.operators import articles as A
from factloom.operators import word_index as WI
from factloom.plans import articles as PA
from factloom.plans import store as P
from factloom.sources.tables import read_table
from tests.conftest import rows_of

ARTICLES = "id long, title string, abstract string"
TERMS = "term_id long, term string, search boolean"


def words_of(title, abstract):
    return re.findall(r"[^\W_]+", f"{title or ''} {abstract or ''}".lower())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_equals_plain_count(spark, root, folder):
    base = os.path.join(root, folder)
    want = {}
    for r in P.merged_abstracts(spark, base).select("id", "title", "abstract").collect():
        for i, word in enumerate(words_of(r.title, r.abstract)):
            want.setdefault((word, r.id), []).append(i)
    got = P.store_word_index(spark, base).collect()
    assert len(got) == len(want) and {(r.word, r.abstract_id): r.positions for r in got} == want


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("phrase", [False, True])
def test_search_by_index_equals_search_of_texts(spark, root, folder, phrase):
    base = os.path.join(root, folder)
    firsts = PA.first_records(spark, base, ["title", "abstract"])
    terms = read_table(spark, base, "terms")
    index = WI.index_articles(firsts.withColumnRenamed("pmid", "id")).cache()
    want = A.match_terms(terms, firsts, "phrase" if phrase else "all_words")
    assert rows_of(WI.find_terms(terms, index, phrase)) == rows_of(want)
    index.unpersist()


def test_repeated_and_missing_words(spark):
    # Made-up articles and terms.
    articles = spark.createDataFrame([(1, "A b a", "b a a"), (2, None, "a b"), (3, "", None), (4, "b", "a")], ARTICLES)
    terms = spark.createDataFrame([(1, "a a", True), (2, "b a", True), (3, "a zebra", True), (4, "...", True), (5, "a", False),
                                   (6, "a b a b", True), (7, "B", True)], TERMS)
    index = WI.index_articles(articles)
    assert rows_of(WI.find_terms(terms, index, True)) == [(1, 1), (2, 1), (2, 4), (6, 1), (7, 1), (7, 2), (7, 4)]
    assert rows_of(WI.find_terms(terms, index)) == [(t, a) for t in (1, 2, 6, 7) for a in (1, 2, 4)]
    assert rows_of(WI.find_terms(terms, index.where("false"))) == rows_of(WI.find_terms(terms.where("false"), index)) == []


def test_loads_extend_index_and_links(spark, tmp_path):
    store = str(tmp_path / "store")
    articles = spark.createDataFrame([(1, "red cell", "x"), (2, "cell", "red y"), (3, "blue cell", ""), (4, None, None)], ARTICLES)

    def load(ids, terms, stop=False):
        def add(links):
            if stop:
                raise RuntimeError("stopped")
            return P.add_numbered_links(spark, store, links, 10)
        rows = spark.createDataFrame(terms, TERMS)
        return P.index_and_link(spark, store, articles.where(articles.id.isin(ids)), rows, add)

    red, blue, cell = (1, "red cell", True), (2, "blue", True), (3, "cell", True)
    assert load([1], [red]) == 1
    with pytest.raises(RuntimeError):
        load([1, 2, 3], [red, blue], stop=True)
    assert load([1, 2, 3, 4], [red, blue]) == 2  # what the stopped load left isn't counted twice
    assert load([1, 2, 3, 4], [red, blue]) == 0
    assert load([1, 2, 3, 4], [red, blue, cell]) == 3  # a new term finds old articles
    links = spark.read.parquet(store + "/links").collect()
    assert sorted((r.term_id, r.abstract_id) for r in links) == [(1, 1), (1, 2), (2, 3), (3, 1), (3, 2), (3, 3)]
    assert sorted(r.link_id for r in links) == list(range(11, 17))
    assert rows_of(P.stored_index(spark, store)) == rows_of(WI.index_articles(articles))
    # A term that was off while articles came in finds them once it is on again.
    articles = articles.union(spark.createDataFrame([(5, "blue", "")], ARTICLES))
    assert load([5], [red, cell]) == 0
    assert load([5], [red, blue, cell]) == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_links_after_a_load(spark, root, folder):
    base = os.path.join(root, folder)
    got = {(r.term_id, r.abstract_id): r.link_id for r in P.load_store_links(spark, base).collect()}
    stored = {(r.term_id, r.abstract_id): r.link_id for r in P.dedupe_links(spark, base).collect()}
    texts = {r.id: set(words_of(r.title, r.abstract)) for r in P.merged_abstracts(spark, base).collect()}
    terms = {r.term_id: set(words_of(r.term, "")) for r in read_table(spark, base, "terms").where("search").collect()}
    found = {(t, a) for t, words in terms.items() for a, text in texts.items() if words and words <= text}
    assert set(got) == set(stored) | found and stored.items() <= got.items()
    new = [n for pair, n in got.items() if pair not in stored]
    top = read_table(spark, base, "stored_links").agg({"link_id": "max"}).first()[0] or 0
    assert len(set(new)) == len(new) and all(n > top for n in new)
