"""Jobs of the text route: stored sentences to relations without parse trees.

Each job takes ``(spark, base_dir)``, reads ``sentence_trees`` (the sentence text
only) and the word table ``lexicon`` from ``base_dir``, and returns one stage of
the route, so each stage can be inspected on the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.operators import extract
from factloom.operators import text as T
from factloom.operators.trees import SENTENCE_KEY
from factloom.plans import extraction
from factloom.sources.tables import read_table


def _sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.prepare_sentences(read_table(spark, base_dir, "sentence_trees")
                               .select(*SENTENCE_KEY, "sentence", "parse_tree"))


def _tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.tag_tokens(T.tokenize(_sentences(spark, base_dir)), read_table(spark, base_dir, "lexicon"))


def _structured(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.structure(T.units(_tagged(spark, base_dir)))


def tokenize_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Treebank-style tokens of every distinct stored sentence with positions."""
    return T.tokenize(_sentences(spark, base_dir))


def tag_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Part-of-speech tag and lemma of every sentence token."""
    return _tagged(spark, base_dir)


def noun_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Noun chunks with their normalised phrase."""
    return T.noun_phrases(T.units(_tagged(spark, base_dir)))


def verb_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verb groups with their predicate (main verb lemma plus particle)."""
    return T.verb_groups(T.units(_tagged(spark, base_dir)))


def argument_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items of conjunction, comma, colon and parenthesis lists."""
    return T.argument_lists(_structured(spark, base_dir))


def attach_modifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """List items after prepositional modifiers are put before their heads."""
    return T.attach_modifiers(_structured(spark, base_dir))


def bind_arguments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relations of every verb group: its clause's subjects crossed with its objects."""
    verbs = T.bind_arguments(_structured(spark, base_dir)).select(*SENTENCE_KEY, F.explode_outer("verbs").alias("verb"))
    return (verbs.select(*SENTENCE_KEY, "verb.clause", F.col("verb.unit").alias("chunk"),
                         F.posexplode("verb.relations").alias("relation_num", "rel"))
            .select(*SENTENCE_KEY, "clause", "chunk", F.col("relation_num").cast("int").alias("relation_num"),
                    F.col("rel.predicate").alias("predicate"), F.col("rel.args").alias("args")))


def extract_from_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relations of every stored sentence from its text alone, or a failure status."""
    return T.extract_from_text(read_table(spark, base_dir, "sentence_trees")
                               .select(*SENTENCE_KEY, "sentence", "parse_tree"),
                               read_table(spark, base_dir, "lexicon"))


def text_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-argument relations of the text route as subject, predicate, object rows."""
    return extract.binary_triples(extract_from_text(spark, base_dir))


def text_route_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sentence with a tree, how far the text route finds the triples of the tree route."""
    return extract.route_agreement(extraction.extract_from_trees(spark, base_dir), extract_from_text(spark, base_dir))
