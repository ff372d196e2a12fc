"""Stored sentences and their supplied parse trees, as Spark column work.

Everything here is a native expression over whole tables: leaves come from a
regular expression over the bracketed text, lemmas from a join with the word
table, and bracket balance from a fold over the bracket characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.operators.joins import small_side

SENTENCE_KEY = ["abstract_id", "sentence_num"]

# A leaf is "(TAG word)" with no bracket inside.
LEAF_PATTERN = r"\(([^()\s]+) ([^()]+)\)"


def bracket_shape(tree: Column) -> Column:
    """Fold over the brackets of ``tree``: final depth, lowest depth, top-level groups."""
    brackets = F.split(F.regexp_replace(tree, r"[^()]", ""), "")
    start = F.struct(F.lit(0).alias("depth"), F.lit(0).alias("low"), F.lit(0).alias("tops"))

    def step(acc, ch):
        opening = ch == F.lit("(")
        depth = F.when(opening, acc["depth"] + 1).otherwise(acc["depth"] - 1)
        return F.struct(
            depth.alias("depth"),
            F.least(acc["low"], depth).alias("low"),
            (acc["tops"] + F.when(opening & (acc["depth"] == 0), 1).otherwise(0)).alias("tops"),
        )

    return F.aggregate(brackets, start, step)


def is_balanced(tree: Column) -> Column:
    """Every bracket closes and none closes before it opens."""
    shape = bracket_shape(tree)
    return (shape["depth"] == 0) & (shape["low"] >= 0)


def is_readable_tree(tree: Column) -> Column:
    """One balanced bracketed expression starting with ``(ROOT``."""
    shape = bracket_shape(tree)
    return (tree.startswith("(ROOT") & (shape["depth"] == 0) & (shape["low"] >= 0)
            & (shape["tops"] == 1))


def tree_status(tree: Column) -> Column:
    return (F.when(tree.isNull(), F.lit("missing"))
            .when(~is_readable_tree(tree), F.lit("malformed"))
            .otherwise(F.lit("ok")))


def by_sentence(df: DataFrame) -> DataFrame:
    """Hash-partition rows by the sentence key into ``spark.sql.shuffle.partitions`` parts.

    Extraction after this shuffle is CPU-bound while the shuffled sentences are
    small, so adaptive execution would coalesce them into a few large partitions
    by bytes; an explicit partition count keeps the work spread over the cluster
    (size the setting to the input, as for any shuffle). Later aggregations and
    windows on the sentence key reuse this partitioning.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *SENTENCE_KEY)


def dedupe_sentences(sentence_trees: DataFrame) -> DataFrame:
    """One row per (abstract_id, sentence_num); a row with a tree wins, then the smallest text."""
    best = F.min(F.struct(F.col("parse_tree").isNull().alias("no_tree"),
                          F.col("sentence").alias("sentence"),
                          F.col("parse_tree").alias("parse_tree")))
    return (sentence_trees.groupBy(*SENTENCE_KEY)
            .agg(best.alias("b"), F.count(F.lit(1)).alias("copies"))
            .select(*SENTENCE_KEY, F.col("b.sentence").alias("sentence"),
                    F.col("b.parse_tree").alias("parse_tree"), "copies"))


def malformed_trees(sentence_trees: DataFrame) -> DataFrame:
    """Keys whose tree is missing or unreadable; a missing tree wins over a malformed one."""
    status = tree_status(F.col("parse_tree"))
    bad = sentence_trees.select(*SENTENCE_KEY, "sentence", status.alias("status")) \
        .where(F.col("status") != "ok")
    return (bad.groupBy(*SENTENCE_KEY)
            .agg(F.min("sentence").alias("sentence"),
                 F.max(F.when(F.col("status") == "missing", 1).otherwise(0)).alias("m"))
            .select(*SENTENCE_KEY, "sentence",
                    F.when(F.col("m") == 1, "missing").otherwise("malformed").alias("status")))


def tree_tokens(sentence_trees: DataFrame) -> DataFrame:
    """Leaves of every balanced tree, left to right, with their tags.

    Repeated rows count once; a key carrying two different trees is left out.
    """
    trees = (sentence_trees
             .where(F.col("parse_tree").isNotNull() & is_balanced(F.col("parse_tree")))
             .groupBy(*SENTENCE_KEY)
             .agg(F.min("parse_tree").alias("parse_tree"),
                  F.countDistinct("parse_tree").alias("variants"))
             .where(F.col("variants") == 1))
    leaves = F.arrays_zip(F.regexp_extract_all("parse_tree", F.lit(LEAF_PATTERN), 1).alias("tag"),
                          F.regexp_extract_all("parse_tree", F.lit(LEAF_PATTERN), 2).alias("token"))
    return (trees.select(*SENTENCE_KEY, F.posexplode(leaves).alias("pos", "leaf"))
            .select(*SENTENCE_KEY, "pos", F.col("leaf.tag").alias("tag"),
                    F.col("leaf.token").alias("token")))


def restore_brackets(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("-lrb-"), F.lit("(")), F.lit("-rrb-"), F.lit(")"))


def lemmatize_tokens(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lemma per token: the word table's lemma of the lower-cased token, else the token lower-cased.

    The word table is joined as a broadcast when its size allows, so the token
    side is never shuffled for the lookup.
    """
    lex = small_side(lexicon.select(F.col("word"), F.col("lemma").alias("lex_lemma")))
    low = F.lower(F.col("token"))
    joined = tokens.join(lex, low == F.col("word"), "left")
    return joined.select(*[c for c in tokens.columns],
                         restore_brackets(F.coalesce(F.col("lex_lemma"), low)).alias("lemma"))
