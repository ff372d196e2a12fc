"""Near-duplicate documents by SimHash, with a covering family of bit masks.

A fingerprint has the majority bits of the hashes of all word shingles. To find every
pair of fingerprints within a radius of r bits, 2**(r+1) - 1 masks each cover about
half of the bits, built so that any r bits are left out by at least one mask (Pagh,
2016). Two fingerprints within the radius therefore agree under some mask, and only
fingerprints with equal masked bits are compared: no pair is lost to chance.

Documents with equal fingerprints are one node from the start. A bucket with many
different fingerprints is divided again by masks over the bits still free, which
halves them each time, so the buckets that are compared stay small with any data.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from factloom.llm.flat import text_slices
from factloom.operators.graph import connected_components
from factloom.session import staged

SEED = 42
BITS = 64
ALL_BITS = (1 << BITS) - 1
MOST = 512  # different fingerprints of a bucket that are compared with each other; more are divided again


def _hashes(text: str, size: int) -> np.ndarray:
    """XXH64 of every shingle of a text; a shorter text is one shingle, a blank one has none."""
    words = text.encode().lower().split()  # on bytes: only A-Z change, only ASCII white space divides
    if not words:
        return np.zeros(0, np.uint64)
    parts = zip(*(words[i:] for i in range(min(size, len(words)))))
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(SEED)), np.uint64)


def fingerprints(texts: pa.Array, size: int) -> np.ndarray:
    """The fingerprint of each text: a bit is set if over half of the shingle hashes have it."""
    each = [_hashes(t or "", size) for t in texts.to_pylist()]
    out = np.zeros(len(each), np.uint64)
    for i, hashes in enumerate(each):
        set_bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        out[i] = np.packbits(2 * set_bits > len(hashes), bitorder="little").view(np.uint64)[0]
    return out


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over ``bits`` such that any ``radius`` of them lie outside at least one mask.

    Each bit has a vector of radius + 1 binary digits, and each mask has the bits
    whose vector has an odd product with the mask's own. For any ``radius`` vectors
    there is one whose product with all of them is even.
    """
    every = range(1, 2 ** (radius + 1))
    vector = {b: every[i % len(every)] for i, b in enumerate(bits)}
    return [sum(1 << b for b in bits if (vector[b] & v).bit_count() % 2) for v in every]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def _bucket_links(radius: int):
    """A function that links the fingerprints of a bucket, each to the first one that it can reach there."""
    @arrow_udf("array<struct<src:bigint,dst:bigint>>")
    def links(buckets: pa.Array) -> pa.Array:
        out = []
        for bucket in buckets.to_pylist():
            prints = np.sort(np.array(bucket, np.int64))
            near = np.bitwise_count((prints[:, None] ^ prints[None, :]).view(np.uint64)) <= radius
            reach, before = np.argmax(near, 1), None
            while before is None or (reach != before).any():
                before = reach
                reach = np.where(near, reach[None, :], len(prints)).min(1)
            moved = np.flatnonzero(reach != np.arange(len(prints)))
            out.append([{"src": a, "dst": b} for a, b in zip(prints[moved].tolist(), prints[reach[moved]].tolist())])
        return pa.array(out, pa.list_(pa.struct([("src", pa.int64()), ("dst", pa.int64())])))

    return links


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``src, dst`` that connect all different fingerprints within ``radius`` bits of each other.

    ``prints`` has the different values of ``print``. Links join the same groups as
    all close pairs would, with fewer than one link per fingerprint and bucket.
    """
    spark = prints.sparkSession
    links = _bucket_links(radius)
    fixed, found = [0], None
    keyed = prints.select("print", F.lit(0).cast("bigint").alias("fixed"))
    while True:
        # The bits fixed so far, with each set of further bits to fix.
        masks = [(_signed(old), _signed(old | new)) for old in fixed for new in covering_masks(
            [b for b in range(BITS) if not old >> b & 1], radius)]
        steps = F.broadcast(spark.createDataFrame(masks, "fixed bigint, mask bigint"))  # at most 15, 225 or 3,375 rows
        keyed = (keyed.join(steps, "fixed").select("print", F.col("mask").alias("fixed"))
                 .withColumn("key", F.col("print").bitwiseAND(F.col("fixed"))))
        buckets = keyed.groupBy("fixed", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        rows = staged(keyed.join(buckets, ["fixed", "key"]), "simhash-buckets")
        own = (rows.where(F.col("n") <= MOST).groupBy("fixed", "key").agg(F.collect_list("print").alias("prints"))
               .select(F.explode(links("prints")).alias("l")).select("l.src", "l.dst"))
        found = own if found is None else found.unionByName(own)
        keyed = rows.where(F.col("n") > MOST).select("print", "fixed").distinct()
        if keyed.isEmpty():
            return found.distinct()
        fixed = sorted({new & ALL_BITS for _, new in masks})


def near_duplicates(documents: DataFrame, size: int = 3, radius: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is a signed 64-bit integer, ``component_id`` the smallest ``doc_id``
    that can be reached over links of at most ``radius`` bits. One row per input row;
    null and blank texts have the fingerprint zero and are linked like any other. A
    null ``doc_id`` is never the smallest unless its group has no other.
    """
    @arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(np.concatenate([np.zeros(0, np.uint64), *(
                fingerprints(part, size) for _, part in text_slices(texts))]).view(np.int64))

    prints = staged(documents.select("doc_id", fingerprint("text").alias("print")), "simhash-prints")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    links = near_links(nodes.select("print"), radius)
    groups = connected_components(prints.sparkSession, nodes.select(F.col("print").alias("id")), links)
    # Only groups of several fingerprints need a common smallest document.
    joined = groups.where("size > 1").join(nodes, F.col("id") == F.col("print")).select("print", "component", "first")
    smallest = joined.groupBy("component").agg(F.min("first").alias("least"))
    first = (nodes.join(joined.join(smallest, "component").select("print", "least"), "print", "left")
             .select("print", F.coalesce("least", "first").alias("component_id")))
    return prints.join(first, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def keep_one_of_each(documents: DataFrame, size: int = 3, radius: int = 3) -> DataFrame:
    """``documents`` without near copies: of each group, the document with the smallest ``doc_id`` stays.

    Rows that repeat a ``doc_id`` are one document and stay or go together.
    """
    stay = (near_duplicates(documents, size, radius).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select(F.col("doc_id").alias("_stays")).distinct())
    return documents.join(stay, F.col("doc_id").eqNullSafe(F.col("_stays")), "left_semi")
