"""Number of tokens of whole texts, counted by the ``tokenizers`` library without keeping the tokens.

Texts are laid end to end and handled in batches of about the same number of bytes,
whatever the lengths of the texts: a long text is spread over several batches, short
ones share one. Texts are only cut where a token can't reach across: before white
space that follows a word. So each cut part has the same tokens by itself as in its
text, and a part that a batch holds many times, such as a common word, is encoded once.

For byte-level BPE vocabularies that split texts into words with the space before
each, have no normaliser, and add no space to the front of a text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from factloom.llm.flat import buffers, is_space, word_hashes

BATCH_BYTES = 1 << 20


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a vocabulary file, once per Python worker, without truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a Spark task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def safe_cuts(data: np.ndarray) -> np.ndarray:
    """Bytes of UTF-8 texts before which a text can be cut without changing its tokens.

    They are white space after a character that surely is none: only the white space in
    front of a word belongs to it, and longer white space must stay in one part.
    """
    ends_space = is_space(data) | ((data - np.uint8(0x1C)) < 4)
    # White space beyond ASCII: U+0085 and U+00A0, and blocks of characters that hold some.
    ends_space[1:] |= (data[:-1] == 0xC2) & ((data[1:] == 0x85) | (data[1:] == 0xA0))
    ends_space[2:] |= (((data[:-2] == 0xE1) & (data[1:-1] == 0x9A)) | ((data[:-2] == 0xE3) & (data[1:-1] == 0x80))
                       | ((data[:-2] == 0xE2) & ((data[1:-1] & 0xFE) == 0x80)))
    return np.flatnonzero(is_space(data[1:]) & ~ends_space[:-1]) + 1


def byte_batches(data: np.ndarray, at: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Borders of batches of at most ``most`` bytes; a part without a safe cut may take more."""
    begin = 0
    while begin < len(data):
        end = len(data)
        if begin + most < end:
            border = at[np.searchsorted(at, begin + most, "right") - 1]  # of the last text to begin in reach
            cuts = safe_cuts(data[max(begin, border - 3):begin + most]) + max(begin, border - 3)
            end = max([border, *cuts[-1:]])
            reach = most
            while end <= begin:  # look further, up to the text's end
                stop = at[np.searchsorted(at, begin, "right")]
                cuts = safe_cuts(data[begin:min(stop, begin + 2 * reach)]) + begin
                end = cuts[0] if len(cuts) else stop if begin + 2 * reach >= stop else begin
                reach *= 2
        yield begin, int(end)
        begin = int(end)


def token_counts(texts: pa.Array, tokenizer: Tokenizer, most: int = BATCH_BYTES) -> np.ndarray:
    """Number of tokens of each text."""
    data, at = buffers(texts)
    total = np.zeros(len(texts), np.int64)
    for begin, end in byte_batches(data, at, most):
        part = data[begin:end]
        inside = at[np.searchsorted(at, begin, "right"):np.searchsorted(at, end)] - begin
        starts = np.union1d(np.append(inside, 0), safe_cuts(part))
        ends = np.append(starts[1:], len(part))
        _, sample, which = np.unique(word_hashes(part, starts, ends), return_index=True, return_inverse=True)
        raw = part.tobytes()
        encoded = tokenizer.encode_batch_fast(
            [raw[a:b].decode() for a, b in zip(starts[sample].tolist(), ends[sample].tolist())], add_special_tokens=False)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))[which]
        first = np.searchsorted(at, begin, "right") - 1
        owner = np.searchsorted(at, starts + begin, "right") - 1 - first
        counts = np.bincount(owner, sizes)
        total[first:first + len(counts)] += counts.astype(np.int64)
    return total


def count_tokens(documents: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to documents.

    ``path`` names the vocabulary file, which every executor must be able to read. Special
    tokens written in a text count as the library reads them; none are added. A null text
    counts as empty. Columns of these names are replaced; rows are independent of each
    other, so repeated ones and an empty table need no care.
    """
    @arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(path)
        for texts in batches:
            yield pa.array(token_counts(texts, tokenizer), pa.int64())

    text: Column = F.coalesce("text", F.lit(""))
    return (documents.withColumns({"n_bytes": F.octet_length(text).cast("bigint"), "n_tokens": count(text)})
            .withColumn("over_limit", F.col("n_tokens") > limit))
