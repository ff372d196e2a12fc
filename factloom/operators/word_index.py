"""An inverted index of articles: for each word and article, the places where the word stands.

It is sorted by word, so a search reads only the entries of its own words. It starts
from the rarest word of each term and looks the other words up in that word's articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.operators.articles import search_tokens
from factloom.operators.joins import small_side
from factloom.operators.terms import active_terms
from factloom.session import staged

FILTER_WORDS = 1_000  # up to so many words are looked up by a filter that the scan itself applies


def index_articles(articles: DataFrame) -> DataFrame:
    """``word, abstract_id, positions`` of the articles (``id, title, abstract``), whose ids are unique.

    Positions count the tokens of title and abstract from 0. Nulls count as empty. The
    result is sorted by word and article; a common word spreads over several partitions.
    """
    text = F.concat_ws(" ", "title", "abstract")
    return (articles.select(F.col("id").alias("abstract_id"), F.posexplode(search_tokens(text)).alias("pos", "word"))
            .repartitionByRange("word", "abstract_id")
            .groupBy("word", "abstract_id").agg(F.array_sort(F.collect_list("pos")).alias("positions"))
            .sortWithinPartitions("word", "abstract_id"))


def term_words(terms: DataFrame) -> DataFrame:
    """Words of the enabled terms: ``term_id, word, places`` with the word's places in the term."""
    return (active_terms(terms).distinct().select("term_id", "term", F.posexplode(search_tokens(F.col("term"))).alias("i", "word"))
            .groupBy("term_id", "term", "word").agg(F.collect_list("i").alias("places")))


def _entries_of(index: DataFrame, words: DataFrame) -> DataFrame:
    """The index entries of the given distinct words.

    A few words become a filter, so that the scan skips the row groups without them.
    """
    few = words.limit(FILTER_WORDS + 1).collect()
    if len(few) <= FILTER_WORDS:
        return index.where(F.col("word").isin([r.word for r in few]))
    return index.join(small_side(words), "word", "left_semi")


def find_terms(terms: DataFrame, index: DataFrame, phrase: bool = False) -> DataFrame:
    """Articles that hold all words of an enabled term, or with ``phrase`` the term itself: ``term_id, abstract_id``.

    The articles of a term's rarest word are the candidates; its other words are only
    looked up there. Terms without a word find nothing.
    """
    wanted = term_words(terms)
    entries = _entries_of(index, wanted.select("word").distinct())
    counts = entries.groupBy("word").agg(F.count(F.lit(1)).alias("articles"))
    plan = staged(wanted.join(counts, "word", "left")
                  .groupBy("term_id", "term").agg(F.array_sort(F.collect_list(F.struct(
                      F.coalesce("articles", F.lit(0)).alias("articles"), "word", "places"))).alias("words"))
                  .where(F.col("words")[0]["articles"] > 0), "term-words")
    starts = _starts(F.col("positions"), F.col("places")) if phrase else F.array().cast("array<int>")
    first = plan.select("term_id", "term", F.col("words")[0]["word"].alias("word"), F.col("words")[0]["places"].alias("places"),
                        F.slice("words", 2, F.size("words")).alias("others"))
    found = entries.join(small_side(first), "word").select("term_id", "term", "abstract_id", "others", starts.alias("starts"))
    if phrase:
        found = found.where(F.size("starts") > 0)
    done = found.where(F.size("others") == 0).select("term_id", "abstract_id")
    rest = (found.where(F.size("others") > 0)
            .select("term_id", "term", "abstract_id", "starts", F.size("others").alias("needed"), F.explode("others").alias("o"))
            .select("*", F.col("o.word").alias("word"), F.col("o.places").alias("places")).drop("o"))
    both = rest.join(entries, ["word", "abstract_id"])
    if not phrase:
        several = both.groupBy("term_id", "term", "abstract_id", "needed").agg(F.count(F.lit(1)).alias("held")).where("held = needed")
    else:
        own = _starts(F.col("positions"), F.col("places"))
        several = (both.select("term_id", "term", "abstract_id", "needed", F.array_intersect("starts", own).alias("starts"))
                   .groupBy("term_id", "term", "abstract_id", "needed").agg(F.collect_list("starts").alias("all"))
                   .where((F.size("all") == F.col("needed")) & (F.size(_common(F.col("all"))) > 0)))
    return done.unionByName(several.select("term_id", "abstract_id")).distinct()


def _common(lists: Column) -> Column:
    return F.aggregate(lists, F.get(lists, F.lit(0)), F.array_intersect)


def _starts(positions: Column, places: Column) -> Column:
    """Where the term would begin, judged by one of its words."""
    return _common(F.transform(places, lambda i: F.transform(positions, lambda p: p - i)))
