"""Jobs of the tree route: stored sentences with supplied parse trees to relations.

Each job takes ``(spark, base_dir)`` and reads the tables it needs from
``base_dir``; the work itself lives in ``factloom.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factloom.operators import extract, tagger, text, trees
from factloom.session import staged
from factloom.sources.tables import read_table, spread


def _sentence_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "sentence_trees")).select(
        "abstract_id", "sentence_num", "sentence", "parse_tree")


def tree_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Leaves of every supplied tree with their part-of-speech tags."""
    return trees.tree_tokens(_sentence_trees(spark, base_dir))


def train_tagger(spark: SparkSession, base_dir: str, groups: int = 5) -> DataFrame:
    """Tags of all tree leaves, each predicted by a tagger that learnt from the articles of the other groups.

    Articles form groups by the remainder of their id, so comparing ``predicted`` with
    ``tag`` tells how well unseen articles are tagged.
    """
    leaves = staged(tree_tokens(spark, base_dir).withColumn("tagger", F.pmod("abstract_id", F.lit(groups)).cast("int")), "leaves")
    others = F.filter(F.sequence(F.lit(0), F.lit(groups - 1)), lambda g: g != F.col("tagger"))
    taggers = tagger.train_taggers(leaves.withColumn("tagger", F.explode(others)))
    key = [*trees.SENTENCE_KEY, "pos"]
    return (leaves.join(tagger.tag_sentences(leaves.drop("tag"), taggers).select(*key, "predicted"), key)
            .select(*key, "token", "tag", "predicted"))


def tag_unparsed_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens and tags of the stored sentences without a readable tree, by a tagger that learnt from all trees."""
    taggers = tagger.train_taggers(tree_tokens(spark, base_dir).withColumn("tagger", F.lit(0)))
    sentences = malformed_trees(spark, base_dir).select(*trees.SENTENCE_KEY, "sentence")
    tokens = text.tokenize(sentences).where("token IS NOT NULL").withColumn("tagger", F.lit(0))
    return staged(tagger.tag_sentences(tokens, taggers).drop("tagger").withColumnRenamed("predicted", "tag"), "tags")


def lemmatize_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lemma of each tree leaf from the word table."""
    tokens = trees.tree_tokens(_sentence_trees(spark, base_dir))
    out = trees.lemmatize_tokens(tokens, read_table(spark, base_dir, "lexicon"))
    return out.select("abstract_id", "sentence_num", "pos", "token", "lemma")


def malformed_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored sentences whose tree is missing or unreadable."""
    return trees.malformed_trees(_sentence_trees(spark, base_dir))


def dedupe_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """One stored sentence per article and position."""
    return trees.dedupe_sentences(_sentence_trees(spark, base_dir))


def extract_from_trees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relations of every parsed sentence, in rule order, or a failure status."""
    return extract.extract_from_trees(_sentence_trees(spark, base_dir),
                                      read_table(spark, base_dir, "lexicon"))


def rejected_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored sentences the tree rules could not use (no tree, unreadable tree, no match)."""
    return extract.rejected_sentences(extract_from_trees(spark, base_dir))


def extraction_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The audit output of an extraction run: all relations found, and the sentences that failed."""
    return staged(extract.extraction_audit(_sentence_trees(spark, base_dir), read_table(spark, base_dir, "lexicon")),
                  "extraction-audit")


def extraction_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentences and relations per extraction status."""
    return extract.extraction_report(extract_from_trees(spark, base_dir))


def binary_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-argument relations as subject, predicate, object rows."""
    return extract.binary_triples(extract_from_trees(spark, base_dir))


def top_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 triples stated in the most articles."""
    return extract.top_statements(binary_triples(spark, base_dir), 20)


# Reference SQL for tree leaves: a leaf is "(TAG word)"; balanced trees only, and a
# key with two different trees is left out.
TREE_TOKENS_SQL = r"""
WITH t AS (
  SELECT abstract_id, sentence_num, min(parse_tree) AS parse_tree
  FROM sentence_trees
  WHERE parse_tree IS NOT NULL
    AND length(parse_tree) - length(replace(parse_tree, '(', '')) =
        length(parse_tree) - length(replace(parse_tree, ')', ''))
  GROUP BY abstract_id, sentence_num
  HAVING count(DISTINCT parse_tree) = 1
), leaves AS (
  SELECT abstract_id, sentence_num,
         regexp_extract_all(parse_tree, '\(([^()\s]+) ([^()]+)\)', 1) AS tags,
         regexp_extract_all(parse_tree, '\(([^()\s]+) ([^()]+)\)', 2) AS toks
  FROM t
)
SELECT abstract_id, sentence_num, CAST(i - 1 AS INTEGER) AS pos, tags[i] AS tag, toks[i] AS token
FROM leaves, range(1, len(toks) + 1) r(i)
"""

DEDUPE_SENTENCES_SQL = """
SELECT abstract_id, sentence_num,
       arg_min(sentence, (parse_tree IS NULL, sentence, parse_tree)) AS sentence,
       arg_min(parse_tree, (parse_tree IS NULL, sentence, parse_tree)) AS parse_tree,
       count(*) AS copies
FROM sentence_trees GROUP BY abstract_id, sentence_num
"""
