"""Passages that occur more than once, found by seeds that are extended to both sides.

A window is a fixed number of consecutive words. From every window, the short word
sequence with the least hash is its seed (winnowing), so equal windows have equal
seeds and neighbouring windows mostly share one. Only seeds that occur twice or more
are extended: to all windows around them that have this seed. Where all the
surroundings agree, they are compared as a whole; where they differ, each window is.
Overlapping repeated windows then merge into maximal repeats.

Nothing is compared pair by pair, so a passage in thousands of documents costs a row
for each occurrence. Seeds and windows have independent 64-bit hashes and count as
equal only if both are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.llm.flat import (BASE, INVERSE, buffers, flat_words, mix, powers, ragged, text_slices, window_hashes,
                               word_borders)
from factloom.session import staged

SEED_WORDS = 8  # at least; longer windows have longer seeds
MOST_WINDOWS = 62  # of one seed, so that a set of them fits the bits of an integer
# Rows are told apart by their id and text, so repeated rows act as one document that occurs twice.
DOCUMENT = ["doc_id", "text_hash"]


def _least_positions(x: np.ndarray, size: int) -> np.ndarray:
    """Position of the least of every ``size`` consecutive values, the first one if equal."""
    def lower(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.where(x[b] < x[a], b, a)

    span, at = 1, np.arange(len(x))
    while span * 2 <= size:
        at = lower(at[:-span], at[span:])
        span *= 2
    rest = size - span
    return lower(at[:len(at) - rest], at[rest:]) if rest else at


def _seed_words(size: int) -> int:
    return min(size, max(SEED_WORDS, size - MOST_WINDOWS + 1))


def _seeds(texts: pa.Array, size: int) -> dict[str, np.ndarray]:
    """Runs of windows with the same seed: text, first and last window, hashes of seed and surroundings."""
    words, at = flat_words(texts)
    if len(words) < size:
        return {k: np.zeros(0, np.int64) for k in ("text", "first", "last", "seed", "around")}
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    short = window_hashes(words, _seed_words(size))
    least = _least_positions(short, size - _seed_words(size) + 1)
    whole = np.flatnonzero(text[:len(least)] == text[size - 1:])  # windows that don't cross texts
    chosen = least[whole]
    first = np.flatnonzero(np.append(True, np.diff(chosen) != 0))
    last = np.append(first[1:], len(chosen)) - 1
    begin, end = whole[first], whole[last] + size
    # The surroundings of a seed are all words of its windows. Their hash is that of the words before
    # the seed, the seed and the words after it, with the seed's place in them.
    total = np.append(np.uint64(0), np.cumsum(mix(words + BASE) * powers(BASE, len(words))))
    inverse = powers(INVERSE, len(words))
    around = mix((total[end] - total[begin]) * inverse[begin] + (chosen[first] - begin).astype(np.uint64) * BASE
                 + (end - begin).astype(np.uint64))
    return {"text": text[begin], "first": begin - at[text[begin]], "last": whole[last] - at[text[begin]],
            "seed": short[chosen[first]].view(np.int64), "around": around.view(np.int64)}


def find_seeds(documents: DataFrame, size: int) -> DataFrame:
    """Seeds of all documents: ``doc_id, text_hash, first, last, seed, around``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch["text"]):
                s = _seeds(texts, size)
                rows = pa.array(s["text"] + start)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(rows), batch["text_hash"].take(rows), pa.array(s["first"], pa.int32()),
                     pa.array(s["last"], pa.int32()), pa.array(s["seed"]), pa.array(s["around"])],
                    ["doc_id", "text_hash", "first", "last", "seed", "around"])

    kind = dict(documents.dtypes)["doc_id"]
    return documents.mapInArrow(run, f"doc_id {kind}, text_hash bigint, first int, last int, seed bigint, around bigint")


def _with_text(documents: DataFrame, by_document: DataFrame, how: str) -> DataFrame:
    """Join what is known of documents to their texts."""
    known = by_document.select(*[F.col(c).alias(f"_{c}") if c in DOCUMENT else F.col(c) for c in by_document.columns])
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    return documents.join(known, same, how).drop("_doc_id", "_text_hash")


def _window_lists(documents: DataFrame, size: int) -> DataFrame:
    """Hashes of the windows around listed seeds: ``seed, around, n, windows`` from ``seeds`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch["text"]):
                words, at = flat_words(texts)
                windows = window_hashes(words, size).view(np.int64)
                lists = batch["seeds"].slice(start, len(texts))
                seeds = lists.flatten()
                begin = np.repeat(at[:-1], lists.value_lengths().to_numpy())
                first = begin + seeds.field("first").to_numpy()
                sizes = begin + seeds.field("last").to_numpy() + 1 - first
                before = np.append(0, np.cumsum(sizes))
                where = np.repeat(first - before[:-1], sizes) + np.arange(before[-1])
                values = pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(windows[where]))
                yield pa.RecordBatch.from_arrays(
                    [seeds.field("seed"), seeds.field("around"), seeds.field("n"), values],
                    ["seed", "around", "n", "windows"])

    return documents.select("text", "seeds").mapInArrow(
        run, "seed bigint, around bigint, n bigint, windows array<bigint>")


def find_repeats(documents: DataFrame, size: int = 35) -> DataFrame:
    """Windows of ``size`` words that also start elsewhere: ``doc_id, text_hash, first, starts``.

    Bit i of ``starts`` says that the window beginning at word ``first + i`` is repeated.
    ``documents`` has ``doc_id``, ``text_hash`` and ``text``.
    """
    seeds = staged(find_seeds(documents, size), "repeat-seeds")
    again = (seeds.groupBy("seed").agg(F.count(F.lit(1)).alias("times"), F.min("around").alias("low"),
                                       F.max("around").alias("high"))
             .where("times > 1").select("seed", (F.col("low") != F.col("high")).alias("varied")))
    repeated = staged(seeds.join(again, "seed"), "repeat-found")
    # One occurrence stands for all with the same surroundings.
    kinds = (repeated.where("varied").groupBy("seed", "around")
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(*DOCUMENT, "first", "last")).alias("one")))
    lists = (kinds.groupBy("one.doc_id", "one.text_hash")
             .agg(F.collect_list(F.struct("one.first", "one.last", "seed", "around", "n")).alias("seeds")))
    windows = staged(_window_lists(_with_text(documents, lists, "inner"), size), "repeat-windows")
    each = windows.select("seed", "around", "n", F.posexplode("windows").alias("i", "window"))
    twice = each.groupBy("seed", "window").agg(F.sum("n").alias("times")).where("times > 1").select("seed", "window")
    starts = (each.join(twice, ["seed", "window"]).groupBy("seed", "around")
              .agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("starts")))
    every = repeated.where("NOT varied").withColumn("starts", F.expr("shiftleft(1L, last - first + 1) - 1"))
    return every.select(*DOCUMENT, "first", "starts").unionByName(
        repeated.where("varied").join(starts, ["seed", "around"]).select(*DOCUMENT, "first", "starts"))


def _cut(texts: pa.Array, repeats: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text, how many lie in repeated windows, and the others joined by spaces."""
    data, at = buffers(texts)
    starts, ends = word_borders(data, at)
    of_text = np.searchsorted(starts, at)
    found = repeats.flatten()
    first = np.repeat(of_text[:-1], repeats.value_lengths().fill_null(0).to_numpy()) + found.field("first").to_numpy()
    bits = found.field("starts").to_numpy()
    change = np.zeros(len(starts) + 1, np.int64)
    for i in range(MOST_WINDOWS):
        begin = first[(bits >> i) & 1 == 1] + i
        np.add.at(change, begin, 1)
        np.add.at(change, begin + size, -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    bounds = np.searchsorted(kept, of_text)
    sizes = (ends - starts)[kept] + 1  # with the character after the word, which becomes a space
    flat = np.append(data, np.uint8(32))[ragged(starts[kept], sizes)]
    flat[np.cumsum(sizes) - 1] = 32
    last = bounds[1:][np.diff(bounds) > 0] - 1
    whole = np.ones(len(flat), bool)
    whole[np.cumsum(sizes)[last] - 1] = False
    sizes[last] -= 1
    offsets = np.append(0, np.cumsum(sizes))[bounds]
    text = pa.Array.from_buffers(pa.large_string(), len(texts), [
        None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(flat[whole])])
    words = np.diff(of_text)
    return words, words - np.diff(bounds), text.cast(pa.string())


def remove_repeats(documents: DataFrame, size: int = 35) -> DataFrame:
    """Every document without its repeated passages: ``doc_id, n_words, n_removed, text``.

    A word goes if a window of ``size`` words that covers it also starts anywhere else,
    in the same document or another; the first occurrence goes as well. ``text`` has the
    other words joined by single spaces. One row per input row; a null text has no words.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    found = (find_repeats(documents, size).groupBy(*DOCUMENT)
             .agg(F.collect_list(F.struct("first", "starts")).alias("repeats")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch["text"]):
                words, removed, text = _cut(texts, batch["repeats"].slice(start, len(texts)), size)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(start, len(texts)), pa.array(words), pa.array(removed), text],
                    ["doc_id", "n_words", "n_removed", "text"])

    kind = dict(documents.dtypes)["doc_id"]
    return _with_text(documents, found, "left").select("doc_id", "text", "repeats").mapInArrow(
        run, f"doc_id {kind}, n_words bigint, n_removed bigint, text string")
