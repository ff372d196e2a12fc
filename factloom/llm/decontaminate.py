"""Documents that hold benchmark items, also reworded ones, by latent semantic search.

Passages of all documents form a matrix of TF-IDF weights over hashed words. A
randomised singular value decomposition of it, from one pass of sums that the tasks
add up, gives a few latent directions. Windows of the documents and the benchmark
items are compared by cosine in that space. A document can hold enough of an item only
if it has one of the item's rarest words, so all windows around these are compared,
and no others. Where they are close, the words decide:
the longest common subsequence must cover most of the item, and unless it covers
nearly all, the item's answer (its last sentence) must be there too.

Benchmark items are sent to the tasks in blocks of a fixed size; documents are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factloom.llm.flat import buffers, text_slices, word_borders, word_hashes
from factloom.llm.sums import sum_arrays

BUCKETS = 1 << 13  # hashed words
LATENT = 64  # directions that are kept
EXTRA = 8  # further random directions, for accuracy
PASSAGE_WORDS = 40
BEFORE, BEHIND = 4, 8  # words around a window that are compared too, for texts that say it with more words
LENGTHS = (0.8, 1, 1.25)  # of an item, for its windows: reworded text can be shorter or longer
BATCH_CELLS = 1 << 22  # words that are looked up at a time
CLOSE = 0.6  # cosine from which words are compared
SHARED = 0.6  # of an item's words, in order, that a document must have
VERBATIM = 0.9  # from here on, the answer isn't checked
ANSWER = 0.5  # of the answer's words
BLOCK_ITEMS = 20_000
SLICE_BYTES = 1 << 19

# Bytes as they are compared: lower case, and ASCII marks separate words.
PLAIN = np.array([32 if b < 128 and not chr(b).isalnum() else b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts without case and marks, and each text's first word."""
    data, at = buffers(texts)
    data = PLAIN[data]
    starts, ends = word_borders(data, at)
    return word_hashes(data, starts, ends), np.searchsorted(starts, at)


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(51)).astype(np.uint16)


def _run_sums(values: np.ndarray, picks: np.ndarray, first: np.ndarray, most: int) -> np.ndarray:
    """Sum of the picked rows of ``values`` in each run of ``picks``, of at most ``most`` picks."""
    sizes = np.diff(np.append(first, len(picks)))
    padded = np.concatenate([values, np.zeros((1, values.shape[1]), values.dtype)])  # short runs pick the last row
    rows = np.append(picks.astype(np.int64), len(values))
    out, more = padded[rows[first]], np.empty((len(first), values.shape[1]), values.dtype)
    for k in range(1, most):
        out += np.take(padded, rows[np.where(sizes > k, first + k, len(picks))], 0, more, "clip")
    return out


def document_counts(documents: DataFrame) -> np.ndarray:
    """In how many texts each hashed word occurs, and the number of texts at the end."""
    def add(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(BUCKETS + 1)
        for _, texts in text_slices(batch["text"], SLICE_BYTES):
            words, at = plain_words(texts)
            seen = np.zeros((len(texts), BUCKETS), bool) if len(texts) * BUCKETS <= 1 << 25 else None
            text = np.repeat(np.arange(len(texts)), np.diff(at))
            if seen is None:
                keys = np.unique(text * BUCKETS + _buckets(words))
                total[:-1] += np.bincount(keys % BUCKETS, minlength=BUCKETS)
            else:
                seen[text, _buckets(words)] = True
                total[:-1] += seen.sum(0)
            total[-1] += len(texts)
        return total

    found = sum_arrays(documents.select("text"), add)
    return np.zeros(BUCKETS + 1) if found is None else found


def latent_space(documents: DataFrame, counts: np.ndarray) -> np.ndarray:
    """What each hashed word adds to a passage's place in the latent space: ``BUCKETS x LATENT``.

    With A the matrix of passages and W random, the sum of A'(AW) over all passages
    gives the leading directions of A'A (a Nystrom approximation). Directions are
    scaled to equal weight, so common words don't outweigh the others. ``counts`` comes
    from ``document_counts``.
    """
    weights = np.log((1 + counts[-1]) / (1 + counts[:-1])).astype(np.float32)
    rng = np.random.default_rng(11)
    directions = rng.normal(size=(BUCKETS, LATENT + EXTRA)).astype(np.float32)

    def add(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(directions.shape, np.float64)
        weighted = directions * weights[:, None]
        for _, texts in text_slices(batch["text"], SLICE_BYTES):
            words, at = plain_words(texts)
            if not len(words):
                continue
            words = _buckets(words)
            place = np.arange(len(words)) - np.repeat(at[:-1], np.diff(at))
            first = np.flatnonzero(place % PASSAGE_WORDS == 0)
            passage = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(words))))
            norm = np.add.reduceat(weights[words] ** 2, first) + 1e-6
            seen = _run_sums(weighted, words, first, PASSAGE_WORDS) / norm[:, None]
            order = np.argsort(words, kind="stable")
            held = words[order]
            begin = np.flatnonzero(np.append(True, held[1:] != held[:-1]))
            total[held[begin]] += np.add.reduceat(seen[passage[order]], begin)
        return (total * weights[:, None]).ravel()

    found = sum_arrays(documents.select("text"), add)
    if found is None:
        return np.zeros((BUCKETS, LATENT), np.float32)
    product = found.reshape(directions.shape)
    small = directions.T.astype(np.float64) @ product
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    usable = values > values[-1] * 1e-6
    root = product @ (vectors[:, usable] / np.sqrt(np.maximum(values[usable], 1e-12)))
    left, scale, _ = np.linalg.svd(root, full_matrices=False)
    kept = scale[:LATENT] > 1e-9
    return (weights[:, None] * left[:, :LATENT][:, kept] / scale[:LATENT][kept]).astype(np.float32)


def common_subsequence(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, with a bit of one integer for each word of ``a``."""
    where: dict[int, int] = {}
    for i, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << i
    every = (1 << len(a)) - 1
    row = every
    for word in b:
        hits = row & where.get(word, 0)
        row = ((row + hits) | (row - hits)) & every
    return len(a) - row.bit_count()


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


class Items:
    """A block of benchmark items: their words, answers and places in the latent space."""

    def __init__(self, rows: list, space: np.ndarray, counts: np.ndarray):
        words, at = plain_words(pa.array([r["text"] or "" for r in rows], pa.string()))
        answers, answer_at = plain_words(pa.array(
            [([s for s in (r["text"] or "").replace("\n", ". ").split(". ") if s.strip(" .")] or [""])[-1] for r in rows],
            pa.string()))
        kept = [i for i in range(len(rows)) if at[i + 1] > at[i]]
        self.ids = [rows[i]["item_id"] for i in kept]
        own = [words[at[i]:at[i + 1]] for i in kept]
        self.words = [w.tolist() for w in own]
        self.lengths = np.array([len(w) for w in own], np.int64)
        self.answers = [set(answers[answer_at[i]:answer_at[i + 1]].tolist()) for i in kept]
        self.places = _unit(np.array([space[_buckets(w)].sum(0) for w in own]).reshape(len(kept), space.shape[1]))
        self.holds = np.zeros((len(kept), BUCKETS), bool)
        # All but the words that an item may lack, and one more: a text with enough of the item has one of them.
        rare = []
        for i, w in enumerate(own):
            self.holds[i, _buckets(w)] = True
            needed = int(np.ceil(SHARED * len(w) - 1e-6))
            rare.append(np.unique(w[np.argsort(counts[_buckets(w)], kind="stable")[:len(w) - needed + 1]]))
        item = np.repeat(np.arange(len(kept)), [len(r) for r in rare])
        rare = np.concatenate([*rare, np.empty(0, np.uint64)])
        order = np.argsort(rare, kind="stable")
        self.rare, first = np.unique(rare[order], return_index=True)
        self.rare_items, self.rare_at = item[order], np.append(first, len(rare))

    def _rare_places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where rare words of items stand, and these items, ordered by the item's length."""
        if not len(self.rare):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        some = np.zeros(1 << 20, bool)
        some[self.rare >> np.uint64(44)] = True
        at = np.flatnonzero(some[words >> np.uint64(44)])
        which = np.minimum(np.searchsorted(self.rare, words[at]), len(self.rare) - 1)
        same = self.rare[which] == words[at]
        at, which = at[same], which[same]
        sizes = self.rare_at[which + 1] - self.rare_at[which]
        each = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        items = self.rare_items[np.repeat(self.rare_at[which], sizes) + each]
        order = np.argsort(self.lengths[items], kind="stable")
        return np.repeat(at, sizes)[order], items[order]

    def _windows(self, words: np.ndarray, begins: np.ndarray, ends: np.ndarray, space: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """First words of windows close to items, these items, and the cosines.

        ``begins`` and ``ends`` have the borders of each word's text. A window counts with the closest of
        its ``LENGTHS``. Windows that have too few of the item's words, also with the words around, can't hold
        enough of it in order, so only the others are placed in the latent space.
        """
        hashed = np.append(_buckets(words), 0).astype(np.int64)
        padded = np.concatenate([space, np.zeros((1, space.shape[1]), space.dtype)])
        places, items = self._rare_places(words)
        lengths = self.lengths[items]
        for size in np.unique(lengths).tolist():
            low, high = np.searchsorted(lengths, (size, size + 1))
            width = size + BEFORE + BEHIND
            step = max(1, BATCH_CELLS // (2 * width))
            for k in range(low, high, step):
                place, item = places[k:min(k + step, high)], items[k:min(k + step, high)]
                # The words of all windows around each place, and how many of them the item has.
                near = place[:, None] + np.arange(1 - width, width)
                inside = (near >= begins[place][:, None]) & (near < ends[place][:, None])
                held = np.zeros((len(place), 2 * width), np.int32)
                np.cumsum(self.holds[item[:, None], hashed[np.where(inside, near, len(words))]] & inside, 1, out=held[:, 1:])
                row, start = np.nonzero(held[:, width:] - held[:, :width] >= SHARED * size)
                first = place[row] + start + 1 - width + BEFORE
                real = (first >= begins[place[row]]) & (first < ends[place[row]])
                found = np.unique(item[row[real]] * len(words) + first[real])
                which, first = np.divmod(found, len(words))
                window, cosine = np.zeros((len(first), space.shape[1])), np.full(len(first), -1.0)
                measured = {max(1, round(size * part)) for part in LENGTHS}
                for n in range(1, max(measured) + 1):
                    at = first + n - 1
                    window += padded[np.where(at < ends[first], hashed[np.minimum(at, len(words))], len(space))]
                    if n in measured:
                        cosine = np.maximum(cosine, np.einsum("ij,ij->i", _unit(window), self.places[which]))
                close = cosine >= CLOSE
                yield first[close], which[close], cosine[close]

    def matches(self, texts: pa.Array, space: np.ndarray) -> Iterator[tuple[int, object, float, float]]:
        """Text, item id, cosine and share of the item's words for every item that a text holds."""
        words, at = plain_words(texts)
        if not len(words):
            return
        text = np.repeat(np.arange(len(texts)), np.diff(at))
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for firsts, items, cosines in self._windows(words, at[text], at[text + 1], space):
            for k in np.argsort(-cosines, kind="stable").tolist():
                first, item, cosine = int(firsts[k]), int(items[k]), float(cosines[k])
                n, wanted, answer = int(text[first]), self.words[item], self.answers[item]
                known = best.get((n, item), (0.0, 0.0))
                if known >= (1.0, cosine):
                    continue
                passage = words[max(first - BEFORE, at[n]):min(first + len(wanted) + BEHIND, at[n + 1])].tolist()
                shared = common_subsequence(wanted, passage) / len(wanted)
                if shared >= VERBATIM or shared >= SHARED and len(answer.intersection(passage)) >= ANSWER * len(answer):
                    best[n, item] = max(known, (shared, cosine))
        for (n, item), (shared, cosine) in best.items():
            yield n, self.ids[item], cosine, shared


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items in documents: ``doc_id, item_id, cosine, shared``, a row for each pair found.

    ``shared`` is the share of the item's words that the document has in order.
    Documents without an item have no row; null or blank texts and items match nothing.
    """
    counts = document_counts(documents)
    space = latent_space(documents, counts)
    ids = dict(documents.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    schema = f"doc_id {ids[0]}, item_id {ids[1]}, cosine double, shared double"
    blocks = -(-benchmark.count() // BLOCK_ITEMS)

    def search(items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(start + n, *rest) for start, texts in text_slices(batch["text"], SLICE_BYTES)
                        for n, *rest in items.matches(texts, space)]
                columns = list(zip(*rows)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(columns[0], pa.int64())), pa.array(columns[1], item_type),
                     pa.array(columns[2], pa.float64()), pa.array(columns[3], pa.float64())],
                    ["doc_id", "item_id", "cosine", "shared"])

        item_type = pa.int64() if ids[1] == "bigint" else pa.int32() if ids[1] == "int" else pa.string()
        return documents.select("doc_id", "text").mapInArrow(run, schema)

    found = documents.sparkSession.createDataFrame([], schema)
    for b in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).select("item_id", "text").collect()
        found = found.unionByName(search(Items(rows, space, counts)))
    return found
