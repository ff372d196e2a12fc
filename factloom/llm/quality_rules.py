"""Quality rules whose cutoffs come with a guaranteed limit on falsely rejected documents.

Each rule compares one share of a document (symbols, capitals, repeated words ...)
with a cutoff. Cutoffs are learnt per stratum, such as the language, from labelled
documents: a cutoff may be used only where an exact binomial bound shows that it
rejects at most the allowed share of good documents. Cutoffs of one rule and
stratum are tested from the most lenient on and the first failure ends the row, so
only the number of rules and strata needs correcting for. Of the cutoffs that
pass, the one that best separates bad from good documents is taken.

Everything is column expressions and aggregations. A document is one row
throughout and only its numbers are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factloom.llm.expressions import let, words
from factloom.operators.joins import small_side
from factloom.session import staged

SYMBOLS = r"[#*$%&|<>]"
CAPITALS = r"\p{Lu}"
MARKS = r"[!?]"

# Rule -> share of the document that must not exceed the rule's cutoff.
RULES = {
    "symbols": "n_symbols / word_chars",
    "marks": "n_marks / word_chars",
    "capitals": "n_capitals / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
}
MOST = 99  # the highest cutoff in per cent; higher shares count as this one
COST = 10  # how much worse rejecting a share of the good documents is than missing a share of the bad
LEAST_WORDS = 50


def _repeated(tokens: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more."""
    last = F.size(tokens) - 3
    windows = F.sort_array(F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
        F.xxhash64(F.get(tokens, i), F.get(tokens, i + 1), F.get(tokens, i + 2)).alias("h"), i.alias("i"))))
    repeats = let(windows, lambda w: F.sort_array(F.transform(
        F.filter(w, lambda x, k: (x["h"] == F.get(w, k - 1)["h"]) | (x["h"] == F.get(w, k + 1)["h"])),
        lambda x: x["i"])))
    covered = F.aggregate(
        repeats, F.struct(F.lit(-3).alias("before"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("before"), (a["n"] + F.least(F.lit(3), i - a["before"])).alias("n")),
        lambda a: a["n"])
    return F.when(last < 0, 0).otherwise(covered)


def text_statistics(text: Column) -> Column:
    """Counts over a whole text, as one struct; all are zero for a null or blank text."""
    def count(of: Column, pattern: str) -> Column:
        return F.length(of) - F.length(F.regexp_replace(of, pattern, ""))

    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(words(text), lambda w: let(F.array_join(w, ""), lambda packed: let(lines, lambda ls: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        F.length(packed).cast("bigint").alias("word_chars"),
        count(packed, SYMBOLS).cast("bigint").alias("n_symbols"),
        (F.size(ls) - F.size(F.array_distinct(ls))).cast("bigint").alias("n_dup_lines"),
        _repeated(w).cast("bigint").alias("n_repeat_words"),
        count(packed, CAPITALS).cast("bigint").alias("n_capitals"),
        count(packed, MARKS).cast("bigint").alias("n_marks"),
        F.size(ls).cast("bigint").alias("n_lines")))))


def _shares(measures: dict[str, str]) -> Column:
    """Each rule's name with the document's share in whole per cent; a share of nothing is zero."""
    return F.array(*[F.struct(F.lit(name).alias("rule"), F.coalesce(
        F.floor(100 * F.try_divide(*map(F.expr, share.rsplit(" / ", 1)))), F.lit(0)).cast("int").alias("per_cent"))
        for name, share in measures.items()])


def tail_within(errors: Column, trials: Column, rate: float, level: Column) -> Column:
    """Whether seeing at most ``errors`` in ``trials`` has a probability of at most ``level`` at ``rate``.

    This is the exact (Clopper-Pearson) test that the true rate is below ``rate``.
    The binomial terms are summed as logarithms, so large counts don't underflow.
    """
    odds = F.lit(rate / (1 - rate))
    start = trials * F.log(F.lit(1 - rate))
    # The sum stops at the mean: beyond it, the probability is near one half or more.
    total = F.aggregate(
        F.sequence(F.lit(0).cast("bigint"), errors),
        F.struct(start.alias("term"), F.lit(float("-inf")).alias("sum")),
        lambda a, j: let(
            F.when(j == 0, a["term"]).otherwise(a["term"] + F.log((trials - j + 1) / F.greatest(j, F.lit(1)) * odds)),
            lambda t: F.struct(t.alias("term"), (F.greatest(t, a["sum"]) + F.log1p(
                F.exp(F.least(t, a["sum"]) - F.greatest(t, a["sum"])))).alias("sum"))),
        lambda a: a["sum"])
    return F.when(errors < trials * rate, total <= F.log(level)).otherwise(False)


def fit_cutoffs(labelled: DataFrame, stratum: str = "lang", good: str = "quality",
                risk: float = 0.03, level: float = 0.05) -> DataFrame:
    """One cutoff in per cent for each stratum and rule: ``stratum, rule, cutoff``.

    ``labelled`` has the statistics of labelled documents, their stratum, and
    ``good`` (1 for documents to keep). With probability ``1 - level``, all cutoffs
    together reject at most the share ``risk`` of the good documents of any stratum.
    A rule without a safe and useful cutoff is left out, so few labels, or none of one
    kind, mean that documents are kept. Null labels are ignored; a null stratum counts as one.
    """
    counts = staged(
        labelled.where(F.col(good).isNotNull())
        .select(F.col(stratum).alias("stratum"), (F.col(good) == 1).cast("bigint").alias("good"),
                F.inline(_shares(RULES)))
        .groupBy("stratum", "rule", F.least("per_cent", F.lit(MOST)).alias("per_cent"))
        .agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")), "quality-counts")
    strata = max(1, counts.select("stratum").distinct().count())

    def beyond(cutoff: Column, what: str) -> Column:
        return F.aggregate("bins", F.lit(0).cast("bigint"),
                           lambda n, b: n + F.when(b["per_cent"] >= cutoff, b[what]).otherwise(0))

    tests = (counts.groupBy("stratum", "rule")
             .agg(F.collect_list(F.struct("per_cent", "good", "bad")).alias("bins"),
                  F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
             .withColumn("cutoff", F.explode(F.sequence(F.lit(1), F.lit(MOST))))
             .withColumn("errors", beyond(F.col("cutoff"), "good"))
             # Null, so without a cutoff, where a stratum has no bad or no good documents.
             .withColumn("gain", F.try_divide(beyond(F.col("cutoff"), "bad"), F.col("all_bad"))
                         - F.try_divide(COST * F.col("errors"), F.col("all_good"))))
    safe = tail_within(F.col("errors"), F.col("all_good"), risk / len(RULES), F.lit(level / len(RULES) / strata))
    return (tests.where((F.col("gain") > 0) & safe).groupBy("stratum", "rule")
            .agg(F.max(F.struct("gain", "cutoff"))["cutoff"].alias("cutoff")))


def judge(documents: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` and ``kept`` to documents with their statistics.

    Documents under ``LEAST_WORDS`` words, or with over half their words in repeated
    windows, fail whatever the cutoffs say.
    """
    rules = small_side(cutoffs.groupBy("stratum").agg(F.collect_list(F.struct("rule", "cutoff")).alias("_rules")))
    broken = F.filter(_shares(RULES), lambda s: F.exists(
        F.col("_rules"), lambda r: (r["rule"] == s["rule"]) & (s["per_cent"] >= r["cutoff"])))
    return (documents.join(rules, F.col(stratum).eqNullSafe(F.col("stratum")), "left")
            .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                        | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .withColumn("broken_rules", F.coalesce(F.transform(broken, lambda s: s["rule"]),
                                                   F.array().cast("array<string>")))
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
            .drop("stratum", "_rules"))


def apply_quality_rules(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, with cutoffs learnt from ``labels``.

    Returns ``doc_id``, ``lang``, the statistics, ``base_failed``, ``broken_rules`` and
    ``kept``, one row per input row. A null text counts as one without words and fails.
    """
    measured = staged(documents.select("doc_id", "lang", text_statistics(F.col("text")).alias("s"))
                      .select("doc_id", "lang", "s.*"), "quality-statistics")
    marks = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return judge(measured, fit_cutoffs(measured.join(marks, "doc_id")))
