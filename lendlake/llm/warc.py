"""WARC archives written and read in bounded pieces, with payload digests kept up as bytes pass.

Each task writes one archive file of gzip members, one per record. Reading
gives a table of chunks: record id, chunk number, bytes so far and the digest
so far, so no reader ever holds a whole payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.storage import new_folder, stored

CHUNK_BYTES = 1 << 16
#: Payloads that repeat and have at least this many bytes become revisit records.
REVISIT_BYTES = 0
_DATE = "1970-01-01T00:00:00Z"
_CHUNKS = "record_id string, warc_type string, refers_to string, stated_digest string, stated_bytes bigint, chunk int, is_last boolean, bytes_so_far bigint, digest_so_far string, data binary"


def payload_digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode("ascii")


def mark_revisits(records: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``records`` (record_id, payload) with ``refers_to``: the smallest id among equal payloads, if another record has it.

    Payloads are compared by SHA-1 and length. NULL payloads count as empty. Records that share the
    smallest id are all first ones; NULL ids are never the smallest unless
    there is no other. Equal payloads meet by digest alone; the payloads themselves
    are joined by record id, so those of a very common digest spread over all tasks.
    """
    filled = records.withColumn("payload", F.coalesce(F.col("payload"), F.lit("").cast("binary")))
    digest = [F.unhex(F.sha1("payload")).alias("_sha1"), F.length("payload").alias("_bytes")]
    digests = stored(filled.select(F.col("record_id").alias("_id"), *digest), "payload-digests")
    first = digests.groupBy("_sha1", "_bytes").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    again = digests.where(F.col("_bytes") >= least_bytes).join(first, ["_sha1", "_bytes"]).where(~F.col("_id").eqNullSafe(F.col("_first")))
    again = again.select("_id", "_sha1", "_bytes", F.col("_first").alias("refers_to")).distinct()
    same = F.col("record_id").eqNullSafe(F.col("_id")) & (F.unhex(F.sha1("payload")) == F.col("_sha1")) & (F.length("payload") == F.col("_bytes"))
    return filled.join(again, same, "left").drop("_id", "_sha1", "_bytes")


def _record(record_id: str, uri: str | None, refers_to: str | None, payload: memoryview) -> Iterator[bytes]:
    """The bytes of one record; a revisit has no block but states the payload's length and digest."""
    sha1 = hashlib.sha1(payload)
    block = payload[:0] if refers_to is not None else payload
    header = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{record_id}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": "".join((uri or "").split()) or None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(sha1)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:record:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "X-Payload-Length": str(len(payload)),
        "Content-Type": "application/octet-stream",
        "Content-Length": str(len(block)),
    }
    yield ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None) + "\r\n").encode("utf-8")
    for at in range(0, len(block), CHUNK_BYTES):
        yield block[at : at + CHUNK_BYTES]
    yield b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write records (record_id long or string, uri, payload binary, refers_to) to ``folder``; returns the file paths.

    A task that runs twice writes two files; only the one whose path its
    committed result names belongs to the archive. NULL ids are written as
    ``null``.
    """
    columns = records.select(F.coalesce(F.col("record_id").cast("string"), F.lit("null")), F.col("uri").cast("string"), F.col("refers_to").cast("string"), "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pafs.FileSystem.from_uri(folder)
        path, sink, count = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for i in range(batch.num_rows):
                if sink is None:
                    system.create_dir(root, recursive=True)
                    sink = system.open_output_stream(path, compression=None)
                record_id, uri, refers_to = (batch.column(k)[i].as_py() for k in range(3))
                payload = batch.column(3)[i].as_buffer()
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                for part in _record(record_id, uri, refers_to, memoryview(payload) if payload is not None else memoryview(b"")):
                    sink.write(packer.compress(part))
                sink.write(packer.flush())
                count += 1
        if sink is not None:
            sink.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([count])], names=["path", "records"])

    return stored(columns.mapInArrow(run, "path string, records bigint"), "archive-files")


class _Unpacked:
    """Reads the bytes of consecutive gzip members in pieces of bounded size."""

    def __init__(self, source):
        self.source, self.unpacker, self.raw, self.ready = source, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        while True:
            if self.unpacker.eof:
                self.raw, self.unpacker = self.unpacker.unused_data or self.raw, zlib.decompressobj(31)
            if not self.raw:
                self.raw = self.source.read(CHUNK_BYTES)
                if not self.raw:
                    return False
            part = self.unpacker.decompress(self.raw, CHUNK_BYTES)
            self.raw = self.unpacker.unconsumed_tail
            if part:
                self.ready += part
                return True
            if self.unpacker.eof:
                self.raw = self.unpacker.unused_data
                self.unpacker = zlib.decompressobj(31)

    def line(self) -> bytes:
        while b"\r\n" not in self.ready and self._more():
            pass
        line, _, self.ready = self.ready.partition(b"\r\n")
        return line

    def take(self, most: int) -> bytes:
        if not self.ready:
            self._more()
        part, self.ready = self.ready[:most], self.ready[most:]
        return part

    def ended(self) -> bool:
        return not self.ready and not self._more()


def _chunks(source, payloads: bool) -> Iterator[tuple]:
    bare = lambda uri: uri.removeprefix("<urn:record:").removesuffix(">") if uri else None
    while not source.ended():
        if source.line() != b"WARC/1.1":
            raise ValueError("not a WARC/1.1 record")
        header = {}
        while line := source.line():
            name, _, value = line.decode("utf-8").partition(": ")
            header[name] = value
        left, chunk, so_far, sha1 = int(header["Content-Length"]), 0, 0, hashlib.sha1()
        while True:
            data = b""
            while left and len(data) < CHUNK_BYTES:
                part = source.take(min(left, CHUNK_BYTES - len(data)))
                if not part:
                    raise ValueError("an archive ends inside a record")
                data += part
                left -= len(part)
            sha1.update(data)
            so_far += len(data)
            yield (
                bare(header["WARC-Record-ID"]), header["WARC-Type"], bare(header.get("WARC-Refers-To")), header["WARC-Payload-Digest"].removeprefix("sha1:"),
                int(header.get("X-Payload-Length", so_far)), chunk, not left, so_far, payload_digest(sha1), data if payloads else None,
            )
            chunk += 1
            if not left:
                break
        source.line(), source.line()


def read_chunks(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The chunk table of archive files: one row per ``CHUNK_BYTES`` of a record, at least one per record.

    The row with ``is_last`` has the digest and length of the whole block.
    ``payloads=False`` leaves ``data`` NULL.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _CHUNKS.split(", ")]
        system, _ = pafs.FileSystem.from_uri(folder)
        kinds = [pa.string()] * 4 + [pa.int64(), pa.int32(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with system.open_input_stream(path, compression=None) as source:
                    rows, size = [], 0
                    for row in _chunks(_Unpacked(source), payloads):
                        rows.append(row)
                        size += len(row[-1] or b"") + 200
                        if size > 64 * CHUNK_BYTES:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    # one file to a task, as many tasks as there are files
    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(run, _CHUNKS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives in the shared folder, read them back and list their records."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    records = pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    archives = new_folder(spark, "archives")
    archives = archives if "://" in archives or archives.startswith("file:") else f"file://{archives}"
    last = read_chunks(write_archives(mark_revisits(records), archives), archives, payloads=False).where("is_last")
    response = F.col("warc_type") == "response"
    return last.select(
        F.when(F.col("record_id") != "null", F.col("record_id")).cast("long").alias("page_id"),
        F.when(response, F.col("bytes_so_far")).otherwise(F.col("stated_bytes")).alias("payload_bytes"),
        F.when(response, F.col("digest_so_far")).otherwise(F.col("stated_digest")).alias("payload_digest"),
        F.col("warc_type").alias("record_type"),
        F.col("refers_to").cast("long").alias("refers_to"),
    )
