"""How the sources of a corpus differ in their words, by language.

Terms are counted by single-pass in-memory indexing. Each task keeps the postings of its
documents in memory until they reach a fixed size, then sends them off as a run sorted by
term, in chunks by hash shard. In each shard a heap merges the runs into the frequencies
of one term after the other. A chunk is opened only when its first term is due.

A source gives every kept term of its language a share, also terms that it lacks. Two
sources without a term differ by the same amount whatever the term, so the distance of
two sources starts from that, and the terms are streamed past to correct it for the
sources that have them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from factloom.llm.flat import buffers, ragged, text_slices, word_hashes
from factloom.operators.joins import is_small
from factloom.session import staged

LEAST_DOCUMENTS = 30  # of its language that a kept term is in
SCALE, PRIOR = 1_000_000_000, 5  # of shares; occurrences that every kept term has besides its own
TERMS_SHOWN = 50  # for each source

MOST_POSTINGS = 1 << 20  # in memory, one for each term, language and source
CHUNK_TERMS = 1 << 10
MATRIX = 1 << 22  # shares compared at a time

# Bytes of terms: ASCII letters, made lower case, and all bytes of other characters; zero elsewhere.
TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)], np.uint8)

RUN = ("shard int, lang string, first binary, terms array<binary>, documents array<bigint>, names array<string>, "
       "sizes array<int>, sources array<int>, counts array<bigint>")


class Postings:
    """Postings of the documents read so far: occurrences and documents by language, source and term."""

    def __init__(self, most: int = MOST_POSTINGS):
        self.most = most
        self.groups: dict[tuple[str, str], int] = {}
        self.clear()

    def clear(self) -> None:
        self.size = 0
        self.parts: list[tuple[np.ndarray, ...]] = []  # group, term, occurrences, documents
        self.hashes = np.zeros(0, np.uint64)
        self.terms = pa.array([], pa.large_binary())

    def add(self, texts: pa.Array, group: np.ndarray) -> None:
        """Add texts, each with the number of its language and source."""
        data, at = buffers(texts)
        data = TERM_BYTES[data]
        inside = np.concatenate([[False], data > 0, [False]])
        inside_text = np.zeros(len(data) + 1, bool)
        inside_text[at] = True  # a text's border ends a term
        starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | inside_text[:-1]))
        ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | inside_text[1:])) + 1
        if not len(starts):
            return
        hashes, sample, term = np.unique(word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        text = np.searchsorted(at, starts, "right") - 1
        pair, count = np.unique(text * len(hashes) + term, return_counts=True)  # of a document and a term
        text, term = np.divmod(pair, len(hashes))
        sizes = (ends - starts)[sample]
        terms = pa.Array.from_buffers(pa.large_binary(), len(sample), [
            None, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(data[ragged(starts[sample], sizes)])])
        self._merge(hashes, terms, group[text], term, count, np.ones(len(count), np.int64))

    def _merge(self, hashes: np.ndarray, terms: pa.Array, *posting: np.ndarray) -> None:
        """Put new terms behind the known ones, and keep the postings with each term's new number."""
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        merged = np.concatenate([self.hashes, hashes[~known]])
        order = np.argsort(merged, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.parts = [(g, place[t], c, d) for g, t, c, d in self.parts]
        self.terms = pa.concat_arrays([self.terms, terms.filter(pa.array(~known))]).take(pa.array(order))
        self.hashes = merged[order]
        group, term, count, documents = posting
        self.parts.append(self._sum([(group, np.searchsorted(self.hashes, hashes)[term], count, documents)]))
        self.size += len(self.parts[-1][0])
        if self.size > self.most and len(self.parts) > 1:
            self.parts = [self._sum(self.parts)]
            self.size = len(self.parts[0][0])

    def _sum(self, parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        group, term, count, documents = (np.concatenate(x) for x in zip(*parts))
        key, which = np.unique(group * len(self.hashes) + term, return_inverse=True)
        return (*np.divmod(key, len(self.hashes)), np.bincount(which, count).astype(np.int64),
                np.bincount(which, documents).astype(np.int64))

    def run(self, shards: int) -> Iterator[pa.RecordBatch]:
        """Give out all postings as a run sorted by shard, language and term, and forget them."""
        if self.parts:
            group, term, count, documents = self._sum(self.parts)
            langs = sorted({lang for lang, _ in self.groups})
            lang = np.array([langs.index(lang) for lang, _ in self.groups])[group]
            rank = np.empty(len(self.terms), np.int64)
            rank[pc.array_sort_indices(self.terms).to_numpy()] = np.arange(len(self.terms))
            shard = (self.hashes % np.uint64(shards)).astype(np.int64)[term]
            order = np.lexsort((group, rank[term], lang, shard))
            group, term, count, documents, lang, shard = (x[order] for x in (group, term, count, documents, lang, shard))
            fresh = np.flatnonzero(np.append(True, (term[1:] != term[:-1]) | (lang[1:] != lang[:-1])))
            held = np.add.reduceat(documents, fresh)
            sizes = np.diff(np.append(fresh, len(term)))
            part = shard[fresh] * len(langs) + lang[fresh]
            cuts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            cuts = np.concatenate([np.arange(a, b, CHUNK_TERMS) for a, b in zip(cuts, np.append(cuts[1:], len(part)))])
            names = [source for _, source in self.groups]
            rows = pa.array(np.append(cuts, len(fresh)), pa.int32())
            postings = pa.array(np.append(fresh, len(term))[np.append(cuts, len(fresh))], pa.int32())
            terms = self.terms.take(pa.array(term[fresh])).cast(pa.binary())
            for i in range(0, len(cuts), 64):  # a few chunks in each batch
                some, more = slice(i, i + 64), slice(i, min(i + 64, len(cuts)) + 1)
                n = len(cuts[some])

                def lists(offsets: pa.Array, values: pa.Array) -> pa.Array:
                    return pa.ListArray.from_arrays(offsets[more], values)

                yield pa.RecordBatch.from_arrays([
                    pa.array(shard[fresh][cuts[some]], pa.int32()), pa.array([langs[k] for k in lang[fresh][cuts[some]]], pa.string()),
                    terms.take(pa.array(cuts[some])), lists(rows, terms), lists(rows, pa.array(held)), pa.array([names] * n),
                    lists(rows, pa.array(sizes, pa.int32())), lists(postings, pa.array(group, pa.int32())),
                    lists(postings, pa.array(count))], [c.split(" ")[0] for c in RUN.split(", ")])
        self.clear()


def index_runs(documents: DataFrame, shards: int, most: int = MOST_POSTINGS) -> DataFrame:
    """Term-sorted runs of the postings of all documents, in chunks of one shard and language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = Postings(most)
        for batch in batches:
            groups = [postings.groups.setdefault(g, len(postings.groups))
                      for g in zip(batch["lang"].to_pylist(), batch["source"].to_pylist())]
            for start, texts in text_slices(batch["text"]):
                postings.add(texts, np.array(groups[start:start + len(texts)]))
                if postings.size > most // 2:
                    yield from postings.run(shards)
        yield from postings.run(shards)

    return documents.mapInArrow(run, RUN)


class _Chunk:
    """An open chunk of a run, with the term that it has come to."""

    def __init__(self, row: dict[str, pa.Scalar]):
        self.lang = row["lang"].as_py()
        self.terms, self.documents = row["terms"].as_py(), row["documents"].as_py()
        self.names = row["names"].as_py()
        self.sources, self.counts = row["sources"].values.to_numpy(), row["counts"].values.to_numpy()
        self.ends = np.cumsum(row["sizes"].values.to_numpy())
        self.place, self.size = 0, len(self.terms)

    def add_to(self, totals: dict[str, int], place: int) -> None:
        """Add the occurrences of a term by source."""
        own = slice(self.ends[place - 1] if place else 0, self.ends[place])
        for source, count in zip(self.sources[own].tolist(), self.counts[own].tolist()):
            name = self.names[source]
            totals[name] = totals.get(name, 0) + count


def merge_runs(runs: DataFrame, shards: int, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """Frequencies of the terms in at least so many documents: ``lang, term, sources, counts``."""
    names = [c.split(" ")[0] for c in RUN.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heap: list[tuple] = []  # the term that an open chunk has come to, its number, the chunk
        found: list[tuple] = []

        def merge_until(border: bytes | None) -> None:
            """Merge all terms before ``border``, or all that are left."""
            while heap and (border is None or heap[0][0] < border):
                term, number, chunk = heap[0]
                parts, documents = [], 0
                while True:
                    place = chunk.place
                    parts.append((chunk, place))
                    documents += chunk.documents[place]
                    chunk.place = place = place + 1
                    if place < chunk.size:
                        heapq.heapreplace(heap, (chunk.terms[place], number, chunk))
                    else:
                        heapq.heappop(heap)
                    if not heap or heap[0][0] != term:
                        break
                    _, number, chunk = heap[0]
                if documents >= least:
                    totals: dict[str, int] = {}
                    for chunk, place in parts:
                        chunk.add_to(totals, place)
                    found.append((chunk.lang, term.decode(), list(totals), list(totals.values())))

        def rows() -> pa.RecordBatch:
            columns = list(zip(*found)) or [()] * 4
            found.clear()
            kinds = pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "term", "sources", "counts"])

        number, current = 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                chunk = _Chunk({name: batch[name][i] for name in names})
                table = batch["shard"][i].as_py(), chunk.lang
                merge_until(chunk.terms[0] if table == current else None)
                current = table
                heapq.heappush(heap, (chunk.terms[0], number, chunk))
                number += 1
            yield rows()
        merge_until(None)
        yield rows()

    return (runs.repartitionById(shards, "shard").sortWithinPartitions("shard", "lang", "first")
            .mapInArrow(run, "lang string, term string, sources array<string>, counts array<bigint>"))


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * (counts + PRIOR) / totals)``, by long division in thousands, so that nothing overflows."""
    out, rest = np.divmod(counts + PRIOR, totals)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, totals)
        out = out * 1000 + digits
    return out + 1


def _share_tables(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Runs of terms of one language: its name, its sources, the terms, who has them, and everyone's shares.

    The last column of the shares is that of the whole language, and the last row that of a missing term.
    """
    langs = batch["lang"].to_pylist()
    first = 0
    while first < len(langs):
        names, totals = batch["names"][first].values, batch["totals"][first].values.to_numpy()
        last = first + 1
        while last < len(langs) and langs[last] == langs[first] and (last - first) * len(totals) < MATRIX:
            last += 1
        sources, counts = batch["sources"].slice(first, last - first), batch["counts"].slice(first, last - first)
        table = np.zeros((last - first + 1, len(totals)), np.int64)
        row = np.repeat(np.arange(last - first), sources.value_lengths().to_numpy())
        table[row, pc.index_in(sources.flatten(), names).to_numpy()] = counts.flatten().to_numpy()
        table[:, -1] = table[:, :-1].sum(1)
        yield langs[first], names, batch["term"].slice(first, last - first), table[:-1] > 0, shares(table, totals)
        first = last


def pair_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What terms change in the distance of two sources, against terms that both lack.

    A task adds its terms up first and sends one row for each pair of a language's sources.
    """
    changes: dict[str, tuple[pa.Array, np.ndarray]] = {}

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, (names, change) in changes.items():
            a, b = np.triu_indices(len(change), 1)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(a), pa.string()), names.take(pa.array(a)), names.take(pa.array(b)),
                pa.array((change + change.T)[a, b])], ["lang", "source", "item", "value"])
        changes.clear()

    for batch in batches:
        for lang, names, _, has, share in _share_tables(batch):
            missing, share, has = share[-1, :-1], share[:-1, :-1], has[:, :-1]
            total = changes.setdefault(lang, (names, np.zeros((len(missing), len(missing)), np.int64)))[1]
            for i in range(len(missing)):
                own = np.flatnonzero(has[:, i])
                change = np.abs(share[own, i, None] - share[own]) - np.abs(missing[i] - missing)
                change[:, :i][has[own, :i]] = 0  # counted already, for the other source
                total[i] += change.sum(0)
            if sum(change.size for _, change in changes.values()) > MATRIX:
                yield from rows()
    yield from rows()


def term_gains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Terms whose share in a source that has them is above that in its language."""
    for batch in batches:
        for lang, names, terms, has, share in _share_tables(batch):
            gain = share[:-1, :-1] - share[:-1, -1:]
            term, source = np.nonzero(has[:, :-1] & (gain > 0))
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(term), pa.string()), names.take(pa.array(source)), terms.take(pa.array(term)),
                pa.array(gain[term, source])], ["lang", "source", "item", "value"])


def audit_sources(documents: DataFrame, least: int = LEAST_DOCUMENTS, shown: int = TERMS_SHOWN,
                  most: int = MOST_POSTINGS) -> DataFrame:
    """Distances of each source to the others of its language, and the terms that mark it: ``lang, source, part,
    item, value, rank``.

    Part ``pair`` has a row for each other source, with the sum of all differences of
    shares; part ``term`` has the ``shown`` terms whose share exceeds the language's the
    most. Ranks go from the largest value down, equal ones by item. A null text,
    language or source reads as empty. Repeated rows are documents of their own, other
    columns are ignored, and an empty table gives no rows. All numbers are exact.
    """
    docs = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    shards = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    terms = staged(merge_runs(index_runs(docs, shards, most), shards, least), "term-frequencies")
    counted = terms.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("c")).groupBy(
        "lang", F.col("c.sources").alias("source")).agg(F.sum("c.counts").alias("n"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    groups = staged(docs.select("lang", "source").distinct().join(counted, ["lang", "source"], "left").join(kept, "lang", "left")
                    .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n", "kept")]), "source-totals")
    # One row for each language: its sources and what their counts are divided by, the whole language last.
    totals = (groups.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("s"),
                                         F.sum("n").alias("n"), F.first("kept").alias("kept"))
              .select("lang", F.col("s.source").alias("names"), F.transform(
                  F.concat("s.n", F.array("n")), lambda n: n + PRIOR * F.col("kept")).alias("totals")))
    # As many tasks as cores: each sends a row for every pair of sources.
    measured = terms.join(F.broadcast(totals) if is_small(groups) else totals, "lang").coalesce(
        terms.sparkSession.sparkContext.defaultParallelism)
    row = "lang string, source string, item string, value bigint"

    changes = measured.mapInArrow(pair_changes, row)
    both = changes.unionByName(changes.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    base = F.when(F.col("kept") > 0, F.call_function("div", F.lit(SCALE * PRIOR), F.col("n") + PRIOR * F.col("kept")))
    start = groups.select("lang", "source", "kept", base.alias("base"))
    pairs = (start.join(start.select("lang", F.col("source").alias("item"), F.col("base").alias("other")), "lang")
             .where(F.col("source") != F.col("item"))
             .join(both.groupBy("lang", "source", "item").agg(F.sum("value").alias("change")), ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", (
                 F.coalesce(F.col("kept") * F.abs(F.col("base") - F.col("other")), F.lit(0))
                 + F.coalesce("change", F.lit(0))).cast("bigint").alias("value")))
    gains = measured.mapInArrow(term_gains, row).select("lang", "source", F.lit("term").alias("part"), "item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).cast("int")
    return pairs.withColumn("rank", rank).unionByName(gains.withColumn("rank", rank).where(F.col("rank") <= shown))
