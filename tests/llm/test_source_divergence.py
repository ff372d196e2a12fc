"""Differences between sources against a plain count, on documents made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from factloom.llm import source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain_count(rows: list[tuple], least: int, shown: int) -> list[tuple]:
    held, counts, sources, out = defaultdict(Counter), defaultdict(Counter), defaultdict(set), []
    for text, lang, source in ([x or "" for x in row] for row in rows):
        own = Counter(TERM.findall(text.translate(LOWER)))
        sources[lang].add(source)
        counts[lang, source] += own
        held[lang].update(own.keys())
    for lang, names in sources.items():
        kept = [t for t, n in held[lang].items() if n >= least]

        def shares(own: Counter) -> dict[str, int]:
            total = sum(own[t] for t in kept)
            return {t: 1 + 10 ** 9 * (own[t] + 5) // (total + 5 * len(kept)) for t in kept}

        every = shares(sum((counts[lang, s] for s in names), Counter()))
        for source in names:
            share = shares(counts[lang, source])
            pairs = [(o, sum(abs(share[t] - other[t]) for t in kept))
                     for o in names - {source} for other in [shares(counts[lang, o])]]
            terms = [(t, share[t] - every[t]) for t in kept if counts[lang, source][t] and share[t] > every[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(found, 1)
                        if part == "pair" or rank <= shown]
    return sorted(out)


@pytest.mark.parametrize("most", [50, 1 << 20])
def test_sources_match_a_plain_count(spark, most):
    rng = random.Random(3)
    words = ["The", "the", "É", "é", "naïve", "x", "日本", "zz", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(rng.choice(["", "-", "1", "\n"]).join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "en", "de", None]),
             rng.choice(["a", "a", "b", "B", None])) for _ in range(300)]
    rows += [(None, "en", "a"), (None, "fr", "only"), ("12 34", "fr", "other"), ("the " * 5000, "en", "c"), rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, value int").repartition(3)
    got = source_divergence.audit_sources(docs, least=10, shown=5, most=most)
    assert sorted(map(tuple, got.collect())) == plain_count(rows, 10, 5)
    assert source_divergence.audit_sources(docs.where("false")).count() == 0


def test_runs_are_sorted_by_term():
    postings = source_divergence.Postings()
    postings.groups = {("en", "a"): 0, ("en", "b"): 1}
    postings.add(pa.array(["b a b", "a c", None]), np.array([0, 1, 1]))
    postings.add(pa.array(["a"]), np.array([0]))
    (batch,) = postings.run(1)
    row = batch.to_pylist()[0]
    assert (row["terms"], row["documents"], row["sizes"]) == ([b"a", b"b", b"c"], [3, 1, 1], [2, 1, 1])
    assert (row["sources"], row["counts"]) == ([0, 1, 0, 1], [2, 1, 2, 1])
    assert list(postings.run(1)) == []
