"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

The merges of many words run together: all their symbols lie in one flat array, and
each round takes the lowest-ranked pair of every word and merges it wherever it
stands in the word. Ranks of pairs are found by binary search over the sorted pair
keys, and after a round only for pairs that a merge has changed. Each distinct word
of a slice of texts is merged once, then its ids are copied to where it stands.

The vocabulary is a ``tokenizers`` JSON file of the kind "BPE with word ends": NFC,
white space dropped, lower case, byte-level symbols. Its path must be readable by
every executor. Token ids are stored packed, as little-endian unsigned 32-bit
integers in a binary column.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from factloom.llm.flat import buffers, ragged, text_slices, word_borders, word_hashes

# White space of Unicode.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
BLANK, LETTER, NUMBER, OTHER = range(4)

SLICE_BYTES = 2 << 20  # texts encoded together; a longer text is a slice of its own


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point, as the split pattern tells them apart."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((BLANK, f"[{SPACE}]"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        kinds[[ord(c) for c in regex.findall(pattern, every)]] = kind
    return kinds


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable Latin-1, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def split_pieces(words: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised pieces of words joined by spaces: their UTF-8 bytes, each piece's size, and its word.

    Lower case goes by character, so a final sigma has no form of its own.
    """
    text = unicodedata.normalize("NFC", words).replace("\u03a3", "\u03c3").lower()
    if "'" in text:  # the pattern's short forms, such as 's, need the pattern itself
        pieces, owner = [], []
        for i, word in enumerate(text.split(" ")):
            found = PIECES.findall(word)
            pieces += [p.encode() for p in found]
            owner += [i] * len(found)
        return (np.frombuffer(b"".join(pieces), np.uint8), np.fromiter(map(len, pieces), np.int64, len(pieces)),
                np.array(owner, np.int64))
    data = np.frombuffer(text.encode(), np.uint8)
    kind = character_kinds()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    begins = (kind == NUMBER) | np.append(True, kind[1:] != kind[:-1])
    first = np.flatnonzero((data & 0xC0) != 0x80)[begins]  # in bytes
    sizes, kept = np.diff(np.append(first, len(data))), kind[begins] != BLANK
    gaps = np.searchsorted(np.flatnonzero(data == 32), first)
    return data[ragged(first[kept], sizes[kept])], sizes[kept], gaps[kept]


class Vocabulary:
    """Ids, merges and special tokens of a vocabulary file, as arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.find_special = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")
        symbols = _byte_symbols()
        self.inner = np.array([ids[c] for c in symbols], np.int64)
        self.last = np.array([ids[c + end] for c in symbols], np.int64)
        tokens = {i: t.encode() + b" " for t, i in [*ids.items(), *self.special.items()]}
        self.size = max(tokens) + 1
        self.token_sizes = np.array([len(tokens.get(i, b"")) for i in range(self.size)])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self.token_bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; one beyond the last if they don't merge."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], len(self.merged))

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in a flat array, and the piece of each."""
        none = len(self.merged)
        owner, ends = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - 1
        symbols = self.inner[data]
        symbols[ends] = self.last[data[ends]]
        rank = np.full(len(symbols), none)  # of each symbol with the next one of its piece
        if len(symbols):
            rank[:-1] = self._rank(symbols[:-1], symbols[1:])
            rank[ends] = none
        done = [(symbols[:0], owner[:0])]
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(first, len(owner)))
            best = np.minimum.reduceat(rank, first)
            if (best == none).any():
                ended = np.repeat(best == none, lengths)
                done.append((symbols[ended], owner[ended]))
                symbols, owner, rank = symbols[~ended], owner[~ended], rank[~ended]
                best, lengths = best[best < none], lengths[best < none]
            where = np.flatnonzero(rank == np.repeat(best, lengths))
            if not len(where):
                break
            # Of a run of hits such as in "aaaa", every second one overlaps the one before.
            count = np.arange(len(where))
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(where) > 1), count, 0))
            where = where[(count - run) % 2 == 0]
            symbols[where] = self.merged[rank[where]]
            rank[where] = rank[where + 1]  # now marks only whether the piece goes on
            keep = np.ones(len(symbols), bool)
            keep[where + 1] = False
            where = where - np.arange(len(where))  # one symbol has gone for each merge before
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            changed = np.concatenate([where, where[where > 0] - 1])
            changed = changed[changed + 1 < len(owner)]
            rank[where] = none
            changed = changed[owner[changed] == owner[changed + 1]]
            rank[changed] = self._rank(symbols[changed], symbols[changed + 1])
        flat, owner = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return flat[order], owner[order]

    def encode_plain(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words joined by spaces, and the word of each; special tokens are read as text."""
        data, sizes, owner = split_pieces(words)
        flat, piece = self.merge(data, sizes)
        return flat, owner[piece]

    def encode_marked(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for a list of words that may hold special tokens."""
        parts = [(i, p) for i, w in enumerate(words) for p in self.find_special.split(w)]
        special = [(n, self.special[p]) for n, (_, p) in enumerate(parts) if p in self.special]
        flat, part = self.encode_plain(" ".join("" if p in self.special else p for _, p in parts))
        part = np.concatenate([part, np.array([n for n, _ in special], np.int64)])
        order = np.argsort(part, kind="stable")
        return (np.concatenate([flat, np.array([i for _, i in special], np.int64)])[order],
                np.array([i for i, _ in parts], np.int64)[part[order]])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Packed token ids of each text."""
        data, at = buffers(texts)
        starts, ends = word_borders(data, at)
        _, sample, word = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        first, sizes = starts[sample], (ends - starts)[sample]
        # Words with an apostrophe or "<" may need the slower ways; all others are encoded as one string.
        marks = np.append(0, np.cumsum((data == ord("'")) | (data == ord("<"))))
        marked = marks[first + sizes] > marks[first]
        plain, others = np.flatnonzero(~marked), np.flatnonzero(marked)
        joined = np.append(data, np.uint8(32))[ragged(first[plain], sizes[plain] + 1)]
        joined[np.cumsum(sizes[plain] + 1) - 1] = 32
        flat, owner = self.encode_plain(joined[:-1].tobytes().decode())
        more, more_owner = self.encode_marked([
            data[a:b].tobytes().decode() for a, b in zip(first[others].tolist(), (first + sizes)[others].tolist())])
        ids = np.concatenate([flat, more]).astype("<u4")
        counts, starting = np.zeros(len(sample), np.int64), np.zeros(len(sample), np.int64)
        for group, own, base in ((plain, owner, 0), (others, more_owner, len(flat))):
            n = np.bincount(own, minlength=len(group))
            counts[group], starting[group] = n, base + np.cumsum(n) - n
        out = ids[ragged(starting[word], counts[word])]
        before = np.append(0, np.cumsum(counts[word]))[np.searchsorted(starts, at)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [
            None, pa.py_buffer((before * 4).astype(np.int64)), pa.py_buffer(out)])

    def decode(self, packed: pa.Array) -> pa.Array:
        """The tokens of each value's ids, special ones too, joined by spaces."""
        raw, at = buffers(packed)
        ids, at = np.frombuffer(raw.tobytes(), "<u4"), at // 4
        sizes = self.token_sizes[ids]
        last = at[1:][np.diff(at) > 0] - 1
        sizes[last] -= 1  # no space after the last token
        out = np.append(0, np.cumsum(sizes))[at]
        return pa.Array.from_buffers(pa.large_string(), len(packed), [
            None, pa.py_buffer(out.astype(np.int64)), pa.py_buffer(self.token_bytes[ragged(self.token_starts[ids], sizes)])])


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, once per Python worker."""
    return Vocabulary(path)


def encode_text(text: Column, path: str) -> Column:
    """Packed token ids of a text; a null text has none (an empty value)."""
    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary(path)
        for texts in batches:
            yield pa.concat_arrays([pa.array([], pa.large_binary()), *(
                vocabulary.encode(part) for _, part in text_slices(texts, SLICE_BYTES))]).cast(pa.binary())

    return encode(text)


def decode_ids(ids: Column, path: str) -> Column:
    """Text of packed token ids; null reads as no ids and gives an empty text."""
    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = load_vocabulary(path)
        for packed in batches:
            yield pa.concat_arrays([pa.array([], pa.large_string()), *(
                vocabulary.decode(part) for _, part in text_slices(packed, SLICE_BYTES))]).cast(pa.string())

    return decode(ids)
