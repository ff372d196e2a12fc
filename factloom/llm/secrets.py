"""Secrets in whole texts: known forms, and tokens that look random.

Known forms are an assigned password or token, a cloud access key and long hex
numbers. Any other long token passes a battery of tests for the encoding it seems
to use: is its alphabet used evenly (chi-squared), does it change between kinds of
characters as often as chance would (runs), and do neighbouring characters go
together (serial correlation)? Each test gives the probability of so random a look
for written text such as long words, paths and identifiers. The combined
probabilities are held against all tokens of similar length in the whole corpus by
the Benjamini-Hochberg rule, so the share of false finds stays limited however
many tokens there are.

All of it is column expressions on one row per document; only counts of rounded
probabilities are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.llm.expressions import let, normal_tail, running_sum

# Kind -> pattern, the group that holds the secret, and its least length in characters.
FORMS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
# A cheaper pattern that every text with a match of enough length has.
HINTS = {"assign": r"(?i)(?:passw|secret|token|api_?key)", "access": "AKIA", "hex": "[0-9a-f]{16}"}
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = (*FORMS, "random")

# Encoding -> pattern of the whole token, and how many characters of each kind its alphabet has
# (letters of one case, of the other, digits, marks).
ENCODINGS = {
    "hex": (r"[0-9a-f]+|[0-9A-F]+", (6, 0, 10, 0)),
    "base32": (r"[A-Z2-7]+", (26, 0, 6, 0)),
    "base36": (r"[a-z0-9]+|[A-Z0-9]+", (26, 0, 10, 0)),
    "base62": (r"[A-Za-z0-9]+", (26, 26, 10, 0)),
    "base64": (r".+", (26, 26, 10, 2)),
}
# Written text: chance that two of its letters are equal, that neighbours differ in kind, and that
# kinds persist, as the correlation of neighbours.
TEXT_REPEAT, TEXT_CHANGE, TEXT_SERIAL = 0.07, 0.1, 0.5

SPANS = "array<struct<start:int,rank:int,end:int>>"  # rank: position of the kind in KINDS, for sorting


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost matches as ``start, end, found`` (code points, end exclusive; ``found`` is the group)."""
    regex = F.lit(pattern)
    return let(F.regexp_extract_all(text, regex, F.lit(0)), lambda whole: let(
        F.regexp_extract_all(text, regex, F.lit(group)), lambda found: let(
            running_sum(F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)), whole,
                                   lambda gap, hit: F.length(gap) + F.length(hit))),
            lambda ends: F.transform(whole, lambda hit, i: F.struct(
                (F.get(ends, i) - F.length(hit)).alias("start"), F.get(ends, i).alias("end"),
                F.get(found, i).alias("found"))))))


def known_spans(text: Column) -> Column:
    """Spans of the known forms, by start and then by kind in the order of ``FORMS``."""
    def of(rank: int, kind: str) -> Column:
        pattern, group, least = FORMS[kind]
        hits = F.filter(_matches(text, pattern, group), lambda m: F.length(m["found"]) >= least)
        return F.when(text.rlike(HINTS[kind]), F.transform(hits, lambda m: F.struct(
            m["start"], F.lit(rank).alias("rank"), m["end"]))).otherwise(F.array().cast(SPANS))

    return F.sort_array(F.concat(*[of(rank, kind) for rank, kind in enumerate(FORMS)]))


def _equal_pairs(token: Column, symbols: Column) -> Column:
    """Pairs of equal characters in a token."""
    return F.aggregate(F.array_distinct(symbols), F.lit(0.0), lambda total, c: total + let(
        (F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double"), lambda k: k * (k - 1) / 2.0))


def _serial_correlation(symbols: Column, n: Column) -> Column:
    """Correlation of each character code with the next one; null if all are equal."""
    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda s, v: s + v)

    codes = F.transform(symbols, lambda c: F.ascii(c).cast("double"))
    from_mean = let(codes, lambda x: let(total(x) / n, lambda m: F.transform(x, lambda v: v - m)))
    return let(from_mean, lambda d: F.try_divide(
        total(F.zip_with(F.slice(d, F.lit(1), F.size(d) - 1), F.slice(d, F.lit(2), F.size(d) - 1), lambda a, b: a * b)),
        total(F.transform(d, lambda v: v * v))))


def _evidence(t: Column) -> Column:
    """Minus the natural logarithm of the probability that written text looks as random as a token.

    ``t`` has the token's length ``n``, its encoding's ``alphabet`` and chance of ``change``,
    and the measured ``pairs``, ``changes`` and ``serial``.
    """
    n, all_pairs = t["n"], t["n"] * (t["n"] - 1) / 2.0
    # Far from chance either way is not random: "a1b2c3" changes too often, "aaaaab" uses few characters.
    chi2 = t["alphabet"] / n * (2 * t["pairs"] + n) - n
    free = t["alphabet"] - 1
    by_chance = (n - 1) * t["change"]
    unlike = (F.abs(t["changes"] - by_chance) > 4 * F.sqrt(by_chance * (1 - t["change"]))) | (
        chi2 > free + 4 * F.sqrt(2 * free))
    even = (all_pairs * TEXT_REPEAT - t["pairs"]) / F.sqrt(all_pairs * TEXT_REPEAT * 1.5)
    runs = (t["changes"] - (n - 1) * TEXT_CHANGE) / F.sqrt((n - 1) * TEXT_CHANGE * (1 - TEXT_CHANGE))
    apart = (math.atanh(TEXT_SERIAL) - F.atanh(F.least(F.greatest(t["serial"], F.lit(-0.99)), F.lit(0.99)))) \
        * F.sqrt(n - 3)
    # Fisher's combination of the three. Within one kind of characters, neighbours say nothing.
    even, runs, apart = (-F.log(F.greatest(normal_tail(z), F.lit(1e-26))) for z in (even, runs, apart))
    together = even + runs + F.when(t["changes"] > 0, F.coalesce(apart, F.lit(0.0))).otherwise(0.0)
    return F.when(unlike, 0.0).otherwise(let(together, lambda x: x - F.log(1 + x + x * x / 2)))


def random_candidates(text: Column) -> Column:
    """Long tokens with ``start, end, band`` (of length) and ``weight`` (-log10 of the probability x 10)."""
    def encoding(token: Column) -> Column:
        out = F.lit(None)
        for pattern, kinds in reversed(ENCODINGS.values()):
            alphabet = sum(kinds)
            # The chance that two neighbouring characters of a random token are of different kinds.
            change = 1 - sum(k * k for k in kinds) / alphabet ** 2
            out = F.when(token.rlike(f"^(?:{pattern})$"), F.struct(
                F.lit(alphabet).alias("alphabet"), F.lit(change).alias("change"))).otherwise(out)
        return out

    def measured(m: Column) -> Column:
        token, n = m["found"], (m["end"] - m["start"]).cast("double")  # products of lengths pass integers
        kinds = F.regexp_replace(token, "[a-z]+|[A-Z]+|[0-9]+|[+/_-]+", "x")
        return let(encoding(token), lambda e: let(F.split(token, ""), lambda symbols: F.struct(
            n.alias("n"), e["alphabet"].alias("alphabet"), e["change"].alias("change"),
            _equal_pairs(token, symbols).alias("pairs"), (F.length(kinds) - 1).alias("changes"),
            _serial_correlation(symbols, n).alias("serial"))))

    def judged(m: Column) -> Column:
        return F.struct(m["start"], m["end"],
                        F.least(F.floor(F.log2(m["end"] - m["start"])), F.lit(10)).cast("int").alias("band"),
                        F.floor(let(measured(m), _evidence) * (10 / math.log(10))).cast("int").alias("weight"))

    empty = F.array().cast("array<struct<start:int,end:int,band:int,weight:int>>")
    return F.when(text.rlike(TOKEN), F.transform(_matches(text, TOKEN), judged)).otherwise(empty)


def discovery_limits(documents: DataFrame, false_share: float = 0.001) -> dict[int, int]:
    """Length band -> least weight of a find, from the random-looking tokens of all documents.

    A weight passes if, of the band's tokens that reach it, at most ``false_share`` are
    expected to be written text. Only the counts per rounded weight are gathered, and
    the result has an entry for each of at most ten bands.
    """
    counts = (documents.select(F.inline(random_candidates(F.coalesce("text", F.lit("")))))
              .groupBy("band", "weight").agg(F.count(F.lit(1)).alias("n")))
    limits = (counts.groupBy("band")
              .agg(F.sum("n").alias("all"), F.collect_list(F.struct("weight", "n")).alias("bins"))
              .select("band", "all", "bins", F.explode("bins.weight").alias("least"))
              .withColumn("reach", F.aggregate("bins", F.lit(0).cast("bigint"), lambda s, b: s + F.when(
                  b["weight"] >= F.col("least"), b["n"]).otherwise(0)))
              .where(F.col("all") * F.pow(F.lit(10.0), -F.col("least") / 10) <= false_share * F.col("reach"))
              .groupBy("band").agg(F.min("least").alias("least")))
    return {r["band"]: r["least"] for r in limits.collect()}


def scan_secrets(documents: DataFrame, false_share: float = 0.001) -> DataFrame:
    """Add the secrets of every document: ``known`` and ``secrets``, arrays of ``start, end, kind``.

    ``known`` holds the known forms; ``secrets`` adds random-looking tokens that touch
    none of them, of kind "random". Positions are code points, ends exclusive. A null
    text has no secrets. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    limits = discovery_limits(documents, false_share)

    def is_find(token: Column) -> Column:
        out = F.lit(False)
        for band, weight in limits.items():
            out = out | ((token["band"] == band) & (token["weight"] >= weight))
        return out

    def with_random(known: Column) -> Column:
        finds = F.filter(random_candidates(text), lambda t: is_find(t) & ~F.exists(
            known, lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])))
        return F.sort_array(F.concat(known, F.transform(finds, lambda t: F.struct(
            t["start"], F.lit(len(FORMS)).alias("rank"), t["end"]))))

    def named(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"], s["end"], F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1).alias("kind")))

    both = let(known_spans(text), lambda known: F.struct(
        named(known).alias("known"), named(with_random(known) if limits else known).alias("secrets")))
    return (documents.withColumn("_found", both).withColumn("known", F.col("_found.known"))
            .withColumn("secrets", F.col("_found.secrets")).drop("_found"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans give one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, start, lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(F.struct(
        s["end"].alias("at"),
        F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(
            a["out"], F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))).alias("out"))),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
