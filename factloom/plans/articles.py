"""Jobs over downloaded article records, the store and the search hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.operators import articles as A
from factloom.operators import hits as H
from factloom.operators import learned as LE
from factloom.operators.joins import small_side
from factloom.operators.terms import active_terms
from factloom.session import staged
from factloom.sources import articles as SA
from factloom.sources.tables import read_table


def parsed_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return SA.parse_records(read_table(spark, base_dir, "article_records"))


def first_records(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """First copy of every readable article, carrying only ``columns`` when given."""
    return A.first_records(parsed_records(spark, base_dir), columns)


def parse_article_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Well-formed records with an integer id, flattened into the abstracts columns."""
    return A.abstracts_columns(parsed_records(spark, base_dir))


def malformed_article_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that cannot be read, with the reason."""
    return SA.malformed_records(parsed_records(spark, base_dir))


def first_record_per_article(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_records(spark, base_dir, ["title"]).select("pmid", "record_id", "fetched_at", "title")


def article_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.article_timestamps(parsed_records(spark, base_dir))


def article_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.article_passages(parsed_records(spark, base_dir))


def publication_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.publication_window(parsed_records(spark, base_dir))


def changed_refetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.changed_refetches(parsed_records(spark, base_dir))


def store_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.store_drift(read_table(spark, base_dir, "stored_abstracts"),
                         first_records(spark, base_dir, ["title", "journal_title"]))


def new_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.new_articles(first_records(spark, base_dir, ["title"]), read_table(spark, base_dir, "stored_abstracts"))


def author_article_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.author_article_counts(first_records(spark, base_dir, ["author_list"]))


def journal_year_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.journal_year_counts(first_records(spark, base_dir, ["journal_title", "pub_date", "abstract"]))


def split_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.split_sentences(first_records(spark, base_dir, ["abstract"]))


def learn_sentence_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentences of each article's abstract, with abbreviations learnt from all abstracts."""
    texts = staged(first_records(spark, base_dir, ["abstract"]).select("pmid", "abstract").where("abstract <> ''"), "abstracts")
    return LE.split_at_learned_ends(texts, "pmid", "abstract", LE.learn_abbreviations(texts, "abstract"))


def lemmatize_unknown_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lemma of every word in titles and abstracts, by rules learnt from the word table where it lacks the word."""
    lexicon = read_table(spark, base_dir, "lexicon")
    text = F.concat_ws(" ", "title", "abstract")
    words = first_records(spark, base_dir, ["title", "abstract"]).select(F.explode(A.search_tokens(text)).alias("word"))
    return LE.guess_lemmas(words.unionByName(lexicon.select("word")), lexicon)


def attach_parses(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.attach_parses(split_sentences(spark, base_dir), read_table(spark, base_dir, "sentence_trees"))


def match_terms_phrase(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.match_terms(read_table(spark, base_dir, "terms"), first_records(spark, base_dir, ["title", "abstract"]), "phrase")


def match_terms_words(spark: SparkSession, base_dir: str) -> DataFrame:
    return A.match_terms(read_table(spark, base_dir, "terms"), first_records(spark, base_dir, ["title", "abstract"]), "all_words")


def resolve_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.resolve_hits(read_table(spark, base_dir, "search_hits"), first_records(spark, base_dir, ["title"]))


def missing_articles(spark: SparkSession, base_dir: str) -> DataFrame:
    readable = SA.readable_records(parsed_records(spark, base_dir)).select("pmid")
    return H.missing_articles(read_table(spark, base_dir, "search_hits"), readable)


def term_sentence_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per enabled term: articles found, downloaded, parsed, and their sentences."""
    terms = small_side(active_terms(read_table(spark, base_dir, "terms")))
    pairs = H.distinct_pairs(read_table(spark, base_dir, "search_hits")).join(terms, "term", "inner")
    readable = SA.readable_records(parsed_records(spark, base_dir)).select("pmid").distinct() \
        .withColumn("downloaded", F.lit(True))
    sentences = (read_table(spark, base_dir, "sentence_trees")
                 .groupBy(F.col("abstract_id").alias("pmid"))
                 .agg(F.max(F.col("parse_tree").isNotNull()).alias("has_tree"),
                      F.countDistinct("sentence_num").alias("n")))
    per_pmid = readable.join(sentences, "pmid", "left")
    joined = pairs.join(per_pmid, "pmid", "left")
    parsed = F.coalesce(F.col("downloaded"), F.lit(False)) & F.coalesce(F.col("has_tree"), F.lit(False))
    out = (joined.groupBy("term_id")
           .agg(F.count(F.lit(1)).alias("found"),
                F.count(F.col("downloaded")).alias("downloaded"),
                F.count(F.when(parsed, 1)).alias("parsed"),
                F.coalesce(F.sum(F.when(parsed, F.col("n"))), F.lit(0)).alias("sentences")))
    return (terms.select("term_id").join(out, "term_id", "left")
            .select("term_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                 for c in ("found", "downloaded", "parsed", "sentences")]))
