"""WARC archives written and read as a table of record chunks.

A payload travels as rows of record id and chunk number, each with the bytes and digest of
the payload so far, so that no task holds more of a record than one chunk while it writes
or reads an archive. Equal payloads are stored once; later records revisit the first.
"""

from __future__ import annotations

import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeworks.llm.joins import one_row_per_id
from lakeworks.session import materialize, read_named, run_dir

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
#: Smaller payloads are always stored.
MIN_SHARED_BYTES = 100
DATE = "2024-01-01T00:00:00Z"
CHUNKS = "page_id long, url string, chunk int, data binary, n_bytes long, digest string, last boolean"
RECORDS = CHUNKS + ", record_type string, refers_to long"


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Gather rows into record batches of about BATCH_BYTES of data (the fourth column)."""
    types = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}
    names, kinds = zip(*(column.split() for column in schema.split(", ")))
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        columns = list(zip(*held)) or [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds)], names)

    for row in rows:
        held.append(row)
        size += len(row[3] or b"") + 200
        if size >= BATCH_BYTES:
            yield batch()
            held, size = [], 0
    yield batch()


def _split(with_data: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(rows(batches), CHUNKS)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for page, url, html in zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(), batch["html"]):
                payload, digest = memoryview((html.as_py() or "").encode()), hashlib.sha256()
                for chunk, at in enumerate(range(0, max(len(payload), 1), CHUNK_BYTES)):
                    data = payload[at : at + CHUNK_BYTES]
                    digest.update(data)
                    end = at + len(data)
                    yield page, url, chunk, bytes(data) if with_data else None, end, digest.hexdigest(), end == len(payload)

    return run


def record_chunks(pages: DataFrame, with_data: bool = True) -> DataFrame:
    """Pages as rows of record id and chunk number, with the size and digest of the payload so far. A null page is empty."""
    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(_split(with_data), CHUNKS)


def record_heads(pages: DataFrame) -> DataFrame:
    """Per page one row with the size and digest of its payload, its record type and the page it revisits.

    Of records with equal payloads of at least 100 bytes the one with the smallest
    ``page_id`` is the response; the others are revisits. The rows look like chunks with
    the number -1, so that they sort before the data of their record.
    """
    totals = materialize(record_chunks(pages, with_data=False).filter("last").drop("data", "chunk", "last"))
    stored = totals.filter(F.col("n_bytes") >= MIN_SHARED_BYTES).groupBy("digest").agg(F.min("page_id").alias("first"))
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return totals.join(stored, "digest", "left").select(
        "page_id", "url", F.lit(-1).alias("chunk"), F.lit(None).cast("binary").alias("data"), "n_bytes", "digest",
        refers_to.isNotNull().alias("last"),
        F.when(refers_to.isNotNull(), "revisit").otherwise("response").alias("record_type"), refers_to.alias("refers_to"),
    )


def _heads(page: int, url: str | None, size: int, digest: str, kind: str, refers_to: int | None) -> bytes:
    """The record's WARC header and the HTTP header that begins its block."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:page:{page}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(http) + (size if refers_to is None else 0)}",
    ]
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def _write(folder: str):
    """Arrow task function: one archive per partition, each record a gzip member of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        path = f"{root}/pages-{task.partitionId():05d}.warc.gz"
        draft = f"{path}.{task.taskAttemptId()}"
        count = 0
        with store.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for page, url, chunk, data, size, digest, last, kind, refers_to in zip(*(c.to_pylist() for c in batch)):
                    if chunk < 0:
                        packer, revisit = zlib.compressobj(6, zlib.DEFLATED, 31), last
                        out.write(packer.compress(_heads(page, url, size, digest, kind, refers_to)))
                        count += 1
                    elif revisit:
                        continue
                    out.write(packer.compress(data or b""))
                    if last:
                        out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        # A retried task replaces the archive of the one before by an equal one.
        store.move(draft, path)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], ["path", "records"])

    return run


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all pages to ``folder`` as WARC files, each in ascending ``page_id``; returns their paths and record counts.

    ``folder`` is a URI that every executor can write to. An id stands for one page: of several
    rows with the same id the one with the longest html is archived. Rows with a null id are
    left out.
    """
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    pages = one_row_per_id(pages.filter(F.col("page_id").isNotNull()), "page_id", "html")
    # Payloads are shuffled once, with the heads among them, rather than joined with them first.
    rows = record_heads(pages).unionByName(record_chunks(pages).drop("url"), allowMissingColumns=True)
    order = rows.repartition("page_id").sortWithinPartitions("page_id", "chunk")
    return materialize(order.mapInArrow(_write(folder), "path string, records long"))


def _header(stream: BinaryIO) -> dict[str, str]:
    """Fields up to the next empty line; the first line has none."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _records(stream: BinaryIO) -> Iterator[tuple]:
    """Chunk rows of every record of an archive, with sizes and digests taken from what is read."""
    page_of = lambda value: int(value.strip("<>").rpartition(":")[2])
    while head := _header(stream):
        page, kind, url = page_of(head["warc-record-id"]), head["warc-type"], head["warc-target-uri"]
        http = _header(stream)
        size = int(http["content-length"])
        if kind == "revisit":
            digest = head["warc-payload-digest"].removeprefix("sha256:")
            yield page, url, 0, None, size, digest, True, kind, page_of(head["warc-refers-to"])
        else:
            digest, done = hashlib.sha256(), 0
            for chunk in range(max(-(-size // CHUNK_BYTES), 1)):
                data = stream.read(min(CHUNK_BYTES, size - done))
                digest.update(data)
                done += len(data)
                yield page, url, chunk, data, done, digest.hexdigest(), done == size, kind, None
        stream.read(4)


def _read(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with gzip.GzipFile(fileobj=store.open_input_stream(path, compression=None)) as stream:
                    yield from _batches(_records(stream), RECORDS)

    return run


def read_archives(written: DataFrame, folder: str) -> DataFrame:
    """Chunk rows of the archives whose ``path`` the table lists, one task per archive."""
    # A given number of partitions: Spark would put short rows like these into one task.
    return written.select("path").repartition(max(written.count(), 1)).mapInArrow(_read(folder), RECORDS)


def run_page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive the table ``pages``, read the archives back and describe each record."""
    folder = run_dir(spark, "archives")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    written = write_archives(read_named(spark, root, "pages"), folder)
    return read_archives(written, folder).filter("last").select(
        "page_id",
        F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
