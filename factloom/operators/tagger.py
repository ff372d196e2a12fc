"""Part-of-speech tags learnt from tagged sentences, by counts of tags per word, per ending and per previous tag.

A sentence gets its most likely sequence of tags. Several taggers can be trained at
once: the column ``tagger`` tells which one a token teaches, or is tagged by. That serves
to test on sentences that a tagger hasn't seen.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from factloom.operators.joins import small_side
from factloom.operators.trees import SENTENCE_KEY
from factloom.session import staged

LONGEST_ENDING = 4  # characters of an unknown word that tell its tags
RARE = 10  # words seen up to so often teach the endings, as unknown words are like them
FOLLOWS = 0.9  # weight of the previous tag; the rest is the tag's share of all tokens
START = ""  # stands before a sentence


class Tagger(NamedTuple):
    """What the taggers have learnt, as stored tables of counts."""

    words: DataFrame  # tagger, word, tags: how often the word has each tag
    endings: DataFrame  # tagger, ending, tags: the same for the endings of rare words
    follows: DataFrame  # tagger, previous, tag, n: how often the tag stands behind the previous one


def _tag_counts(rows: DataFrame, key: str) -> DataFrame:
    return (rows.groupBy("tagger", key, "tag").agg(F.sum("n").alias("n"))
            .groupBy("tagger", key).agg(F.array_sort(F.collect_list(F.struct("tag", "n"))).alias("tags")))


def _endings(word: Column) -> Column:
    """What an unknown word is judged by, from nothing over the kind of its first character to its last characters."""
    kind = (F.when(word.rlike(r"^\p{Lu}"), "A").when(word.rlike(r"^\p{L}"), "a").when(word.rlike(r"^\p{N}"), "0").otherwise("."))
    last = F.transform(F.sequence(F.lit(0), F.least(F.length(word), F.lit(LONGEST_ENDING))), lambda n: F.concat(kind, F.right(word, n)))
    return F.concat(F.array(F.lit("")), last)


def train_taggers(leaves: DataFrame) -> Tagger:
    """Taggers from tokens with tags: ``tagger, abstract_id, sentence_num, pos, token, tag``."""
    before = F.lag("tag", 1, START).over(Window.partitionBy("tagger", *SENTENCE_KEY).orderBy("pos"))
    follows = leaves.select("tagger", before.alias("previous"), "tag").groupBy("tagger", "previous", "tag").agg(
        F.count(F.lit(1)).alias("n"))
    words = staged(_tag_counts(leaves.select("tagger", F.col("token").alias("word"), "tag", F.lit(1).alias("n")), "word"), "tagger-words")
    seen = F.aggregate("tags", F.lit(0).cast("bigint"), lambda n, t: n + t["n"])
    rare = (words.where(seen <= RARE).select("tagger", _endings(F.col("word")).alias("e"), F.explode("tags").alias("t"))
            .select("tagger", F.explode("e").alias("ending"), "t.tag", "t.n"))
    return Tagger(words, staged(_tag_counts(rare, "ending"), "tagger-endings"), staged(follows, "tagger-follows"))


class TagOrder:
    """How likely tags follow each other, for one tagger."""

    def __init__(self, counts: Sequence[tuple[str, str, int]]):
        self.pairs = {(previous, tag): n for previous, tag, n in counts}
        self.before, self.tags = Counter(), Counter()
        for previous, tag, n in counts:
            self.before[previous] += n
            self.tags[tag] += n
        self.all = sum(self.tags.values())

    def cost(self, previous: str, tag: str) -> float:
        """Minus the logarithm of how much likelier the tag is behind the previous one than elsewhere."""
        share = self.tags[tag] / self.all
        behind = self.pairs.get((previous, tag), 0) / self.before[previous] if self.before[previous] else share
        return -math.log((FOLLOWS * behind + (1 - FOLLOWS) * share) / share)

    def best(self, tags: Sequence[Sequence[str] | None], counts: Sequence[Sequence[int] | None]) -> list[str | None]:
        """The cheapest tag for each token, given the tags that it may have and how often; of equals, the first by name."""
        if not self.tags:
            return [None] * len(tags)
        costs, back = {START: 0.0}, []
        for own, n in zip(tags, counts):
            if own is None:  # nothing is known: any tag, by its share
                own = sorted(self.tags)
                n = [self.tags[t] for t in own]
            total, now, came = sum(n), {}, {}
            for tag, times in zip(own, n):
                before, came[tag] = min((cost + self.cost(previous, tag), previous) for previous, cost in costs.items())
                now[tag] = before - math.log(times / total)
            costs = now
            back.append(came)
        tag = min(costs, key=lambda t: (costs[t], t))
        path = []
        for came in reversed(back):
            path.append(tag)
            tag = came[tag]
        return path[::-1]


def tag_sentences(tokens: DataFrame, taggers: Tagger) -> DataFrame:
    """``tokens`` (``tagger, abstract_id, sentence_num, pos, token``) with ``predicted``, the most likely tags.

    It is null only if the tagger has learnt nothing. Every task gets the table of
    neighbouring tags, whose size depends on the set of tags and not on the data.
    """
    orders = defaultdict(list)
    for r in taggers.follows.collect():
        orders[r.tagger].append((r.previous, r.tag, r.n))

    @F.pandas_udf("array<string>")
    def best_tags(tagger: pd.Series, tags: pd.Series, counts: pd.Series) -> pd.Series:
        ready = {t: TagOrder(orders.get(t, ())) for t in tagger.unique()}
        return pd.Series([ready[t].best(a, n) for t, a, n in zip(tagger, tags, counts)], dtype=object)

    known = tokens.join(small_side(taggers.words.withColumnRenamed("word", "token")), ["tagger", "token"], "left")
    unknown = (known.where("tags IS NULL").select("tagger", "token").distinct()
               .select("*", F.posexplode(_endings(F.col("token"))).alias("length", "ending"))
               .join(small_side(taggers.endings), ["tagger", "ending"])
               .groupBy("tagger", "token").agg(F.max_by("tags", "length").alias("guess")))
    sentences = (known.join(small_side(unknown), ["tagger", "token"], "left")
                 .groupBy("tagger", *SENTENCE_KEY)
                 .agg(F.array_sort(F.collect_list(F.struct("pos", "token", F.coalesce("tags", "guess").alias("tags")))).alias("t")))
    path = best_tags("tagger", F.transform("t", lambda t: t["tags"]["tag"]), F.transform("t", lambda t: t["tags"]["n"]))
    return (sentences.withColumn("path", path)
            .select("tagger", *SENTENCE_KEY, F.explode(F.arrays_zip("t", "path")).alias("z"))
            .select("tagger", *SENTENCE_KEY, "z.t.pos", "z.t.token", F.col("z.path").alias("predicted")))
