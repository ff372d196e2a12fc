"""Token counts against the tokenizers library, on texts made up for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from factloom.llm import token_counts
from factloom.llm.jobs import vocabulary_path

SIGNS = [*"ab'slt19  \n\n\t\x1c\x85\xa0 　。é😀.,中文́​", "<|endoftext|>", "   ", "\r\n"]


def expected(texts: list[str | None]) -> list[int]:
    tokenizer = token_counts.load_tokenizer(vocabulary_path("byte_bpe_50k.json"))
    return [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]


@pytest.mark.parametrize("most", [7, 100, 1 << 20])
def test_cuts_change_no_count(most):
    rng = random.Random(1)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 80))) for _ in range(2000)]
    texts += ["", None, "a" * 3000, " " * 3000, "a " * 3000, "　" * 50]
    tokenizer = token_counts.load_tokenizer(vocabulary_path("byte_bpe_50k.json"))
    assert token_counts.token_counts(pa.array(texts), tokenizer, most).tolist() == expected(texts)


def test_count_tokens(spark):
    texts = [None, "", "one two", "é " * 600, "long words " * 200_000, "one two"]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = token_counts.count_tokens(rows, vocabulary_path("byte_bpe_50k.json")).collect()
    assert [r.n_tokens for r in sorted(got)] == expected(texts)
    assert [r.n_bytes for r in sorted(got)] == [len((t or "").encode()) for t in texts]
    assert [r.over_limit for r in sorted(got)] == [n > 512 for n in expected(texts)]
    assert token_counts.count_tokens(rows.where("false"), vocabulary_path("byte_bpe_50k.json")).count() == 0
