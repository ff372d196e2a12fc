"""Web archives (WARC 1.1, gzip) written and read in parallel.

Pages are sorted by id over ranges, and each task writes its range into files that
roll over at a compressed size. Equal inputs give equal files: headers, record ids
and digests are made anew from the page alone. A task writes under names of its own
and reports them in a manifest; only files that the finished manifest lists get their
final names, so failed or repeated attempts leave nothing that counts.

A payload that occurs several times is stored once; the other pages refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROLL_BYTES = 64 << 20
DATE = "1970-01-01T00:00:00Z"
MANIFEST = "file string, temporary string, records bigint, bytes bigint"
RECORDS = ("page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, "
           "refers_to bigint, payload binary")


def _uri(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _page_id(uri: str | None) -> int | None:
    digits = uri[len("<urn:x-page:"):-1] if uri else ""
    return int(digits) if digits else None


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str,
           refers_to: int | None, date: str) -> bytes:
    """One record. A revisit has no payload, but the headers with the payload's size and digest."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    headers = {
        "WARC-Type": "response" if payload is not None else "revisit",
        "WARC-Record-ID": _uri(page_id),
        "WARC-Date": date,
        # A line break in an address would end the header.
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
    }
    if payload is None:
        headers |= {"WARC-Refers-To": _uri(refers_to),
                    "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    block += payload or b""
    headers |= {"WARC-Block-Digest": _sha1(block), "Content-Type": "application/http; msgtype=response",
                "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _write_range(folder: str, roll_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        done, out, records, size = [], None, 0, 0

        def close() -> None:
            out.close()
            name = f"pages-{part:05d}-{len(done):05d}.warc.gz"
            done.append((name, temporary, records, size))

        for batch in batches:
            # One record at a time: a batch is never copied as a whole.
            for i in range(batch.num_rows):
                row = [c[i].as_py() for c in batch.columns]
                if out is not None and size >= roll_bytes:
                    close()
                    out = None
                if out is None:
                    temporary, records, size = f"{attempt}-{len(done):05d}.tmp", 0, 0
                    out = fs.open_output_stream(f"{root}/{temporary}")
                member = gzip.compress(record(*row, date), mtime=0)
                out.write(member)
                records, size = records + 1, size + len(member)
        if out is not None:
            close()
        yield pa.RecordBatch.from_arrays(
            [pa.array([d[i] for d in done], t) for i, t in enumerate((pa.string(), pa.string(), pa.int64(), pa.int64()))],
            ["file", "temporary", "records", "bytes"])

    return run


def link_copies(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """A row per page in the order of the archives: ``page_id, url, payload, size, digest, first``.

    Pages with the payload of another one have its id as ``first``, and no payload.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumns({
        "size": F.octet_length("payload").cast("bigint"), "digest": F.sha1("payload")})
    copies = (rows.where(F.col("size") >= least_revisit_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select(F.col("digest").alias("_digest"), "first"))
    # An id may occur with several payloads, so both find the revisits.
    refers = (rows.select("page_id", "digest").join(copies, F.col("digest") == F.col("_digest"))
              .where("page_id > first OR page_id IS NULL").select("page_id", "digest", "first").distinct())
    # References travel as rows without a page, so that payloads are shuffled only once: a
    # reference comes before the pages with its id and digest, in the range of their id.
    both = rows.withColumn("is_page", F.lit(True)).unionByName(
        refers.withColumn("is_page", F.lit(False)), allowMissingColumns=True).repartitionByRange("page_id")
    order = ("page_id", "digest", "is_page", "url")
    before = Window.partitionBy(*order[:2]).orderBy(*order[2:]).rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("first", F.first("first", ignorenulls=True).over(before)).where("is_page")
            .sortWithinPartitions(*order)
            .select("page_id", "url", F.when(F.col("first").isNull(), F.col("payload")).alias("payload"),
                    "size", "digest", "first"))


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, roll_bytes: int = ROLL_BYTES,
                   date: str = DATE) -> DataFrame:
    """Write a record per row of ``page_id, url, html`` into ``folder`` and return its manifest.

    ``folder`` is a new folder that all executors share. Of rows with equal payloads of
    at least ``least_revisit_bytes`` bytes, those with the smallest ``page_id`` are full
    records and the others refer to it. A null page is an empty payload. The manifest,
    also kept as the table ``folder/manifest``, has each file's name, records and bytes.
    """
    spark = pages.sparkSession
    fs, root = FileSystem.from_uri(folder)
    fs.create_dir(root)
    written = link_copies(pages, least_revisit_bytes).mapInArrow(_write_range(folder, roll_bytes, date), MANIFEST)
    written.write.parquet(f"{folder}/attempts")  # Spark keeps the report of one attempt of each task
    listed = spark.read.schema(MANIFEST).parquet(f"{folder}/attempts")

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        for batch in batches:
            for name, temporary in zip(batch["file"].to_pylist(), batch["temporary"].to_pylist()):
                # An attempt before this one may have renamed the file already.
                if fs.get_file_info(f"{root}/{temporary}").type != FileType.NotFound:
                    fs.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch.select(["file", "records", "bytes"])

    kept = "file string, records bigint, bytes bigint"
    listed.mapInArrow(rename, kept).write.parquet(f"{folder}/manifest")
    return spark.read.schema(kept).parquet(f"{folder}/manifest")


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the manifest's files: ``RECORDS``; digests of full records are checked.

    Revisits have no payload, but the size and digest of the one they refer to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder)
        names = [f.split()[0] for f in RECORDS.split(", ")]
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary())
        for batch in batches:
            for name in batch["file"].to_pylist():
                rows, held = [], 0
                with fs.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for headers, block in read_records(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        full, digest = headers["warc-type"] == "response", headers["warc-payload-digest"]
                        if full and _sha1(payload) != digest:
                            raise ValueError(f"{name}: payload of {headers['warc-record-id']} doesn't match its digest")
                        size = int(head.rpartition(b"Content-Length: ")[2].split()[0])
                        rows.append((_page_id(headers["warc-record-id"]), headers["warc-target-uri"], headers["warc-type"],
                                     size, digest.removeprefix("sha1:"), _page_id(headers.get("warc-refers-to")),
                                     payload if full else None))
                        held += len(block)
                        if held >= 4 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = max(1, manifest.count())
    return manifest.select("file").repartition(min(files, 10_000)).mapInArrow(run, RECORDS)
