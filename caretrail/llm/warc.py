"""WARC archives: writing pages, giving every record a gzip member of its own, and reading by offset."""

from __future__ import annotations

import gzip
import posixpath
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads below this size are stored again rather than referred to.
LEAST_REVISIT = 100
#: Revisits up to this number (80 bytes each) are sent to every executor; beyond it they are joined by a shuffle.
MOST_BROADCAST = 200_000
CHUNK = 1 << 20

INDEX = "archive string, offset long, length long, record_id string, record_type string, target_uri string"
RECORD = "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# ---------------------------------------------------------------- writing


def _header(name: str, value: Column) -> Column:
    """A header line, or NULL for a NULL value; characters that would end the line are left out."""
    return F.concat(F.lit(f"{name}: "), F.translate(value.cast("string"), "\r\n\0", ""))


def _lines(*lines: Column) -> Column:
    return F.concat_ws("\r\n", *lines)


def revisits(pages: DataFrame) -> DataFrame:
    """``record_id, digest, refers_to`` of pages whose payload a page with a smaller id has already."""
    sized = pages.where(F.octet_length("payload") >= LEAST_REVISIT).select("record_id", "digest")
    first = sized.groupBy("digest").agg(F.min("record_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return sized.join(first, "digest").where(F.col("record_id") != F.col("refers_to")).select("record_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str) -> None:
    """Write ``record_id, target_uri, payload`` as WARC files that are one gzip stream each.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is a
    response; the others are revisits of it and carry headers only. A NULL payload is
    empty, and a NULL address is left out. Rows without an id can't be referred to and are
    responses, as are rows that repeat the id of a response. ``date`` is the capture time
    of all pages, such as ``2024-05-01T00:00:00Z``.
    """
    pages = pages.select("record_id", "target_uri", F.coalesce("payload", F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    known = revisits(pages).checkpoint()
    known = F.broadcast(known) if known.count() <= MOST_BROADCAST else known
    pages = pages.join(known, ["record_id", "digest"], "left")
    again, size = F.col("refers_to").isNotNull(), F.octet_length("payload")
    http = _lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), _header("Content-Length", size), F.lit("\r\n"))
    block = F.when(again, http).otherwise(F.concat(http, "payload"))

    def identity(c: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))

    record = _lines(
        F.lit("WARC/1.1"), F.when(again, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        _header("WARC-Record-ID", F.coalesce(identity("record_id"), F.lit("<urn:page:>"))), _header("WARC-Target-URI", F.col("target_uri")),
        _header("WARC-Date", F.lit(date)), _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.lit(f"WARC-Profile: {IDENTICAL}")), _header("WARC-Refers-To", identity("refers_to")),
        F.lit("Content-Type: application/http; msgtype=response"), _header("Content-Length", F.octet_length(block)), F.lit("\r\n"),
    )
    # the line separator is what ends a WARC record
    pages.select(F.concat(record, block)).write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(folder)


# ---------------------------------------------------------------- normalising


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark writes it, and the path inside it."""
    path = re.sub(r"^file:/+", "file:///", re.sub(r"^s3[an]:", "s3:", path))
    return fs.FileSystem.from_uri(path)


def read_headers(archive: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next header block, as it stands and by lower-case name; both empty at the end."""
    raw, found = b"", {}
    while line := archive.readline():
        if line.strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        elif not raw:
            continue  # the empty lines that end the record before
        raw += line
        if not line.strip():
            break
    return raw, found


def split_members(source: BinaryIO, sink: BinaryIO, level: int = 6) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Copy every record of a gzipped archive to a gzip member of its own; yields offset, length and headers.

    The source is inflated once, from start to end, in pieces: memory doesn't depend on
    its size or on the size of a record.
    """
    offset = 0
    with gzip.GzipFile(fileobj=source) as archive:
        while True:
            raw, headers = read_headers(archive)
            if not raw:
                return
            member = zlib.compressobj(level, wbits=31)
            length = sink.write(member.compress(raw))
            left = int(headers["content-length"])
            while left:
                piece = archive.read(min(left, CHUNK))
                if not piece:
                    raise EOFError("the archive ends inside a record")
                left -= len(piece)
                length += sink.write(member.compress(piece))
            length += sink.write(member.compress(b"\r\n\r\n") + member.flush())
            yield offset, length, headers
            offset += length


def normalise(spark: SparkSession, archives: str, folder: str, level: int = 6) -> DataFrame:
    """Rewrite the gzipped archives in a folder so that every record can be read alone; returns their index.

    Archives go to ``<folder>/archives``, and the index with the archive, offset and length of
    every record to ``<folder>/index`` as Parquet. Archives that have a member per record, or
    several, are taken as well. One task rewrites one archive. It writes to a name of its own
    first, so a task that is repeated replaces the archive by an equal one. An archive that
    is cut off or no WARC file fails the job with its name.
    """
    target = f"{folder}/archives"

    def rewrite(batches):
        for batch in batches:
            for path in batch["path"].to_pylist():
                (store, at), (out, top) = store_of(path), store_of(target)
                name = f"{posixpath.basename(at).split('.')[0]}-{zlib.crc32(path.encode()):08x}.warc.gz"
                out.create_dir(top)
                part = f"{top}/.{name}.{uuid4().hex}"
                rows = []
                try:
                    with store.open_input_stream(at, compression=None) as source, out.open_output_stream(part, compression=None) as sink:
                        for offset, length, h in split_members(source, sink, level):
                            rows.append((f"{target}/{name}", offset, length, h.get("warc-record-id"), h.get("warc-type"), h.get("warc-target-uri")))
                            if len(rows) == 10_000:
                                yield _batch(rows, INDEX)
                                rows = []
                except (EOFError, KeyError, OSError, ValueError, zlib.error) as error:
                    raise ValueError(f"{path} can't be read as a WARC archive") from error
                out.move(part, f"{top}/{name}")
                yield _batch(rows, INDEX)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(archives).select("path")
    files.repartition(max(1, files.count()), "path").mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (field.split() for field in schema.split(","))]
    return pa.RecordBatch.from_pylist([dict(zip((f[0] for f in fields), row)) for row in rows], schema=pa.schema(fields))


# ---------------------------------------------------------------- reading


def _record(member: bytes) -> tuple:
    """The columns of ``RECORD`` from one gzip member."""
    plain = zlib.decompress(member, wbits=31)
    head, _, rest = plain.partition(b"\r\n\r\n")
    h = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
    block = rest[: int(h["content-length"])]
    http, payload, size = b"", block, None
    if h.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(stated[1]) if stated else None
    revisit = h.get("warc-type") == "revisit"
    digest = h.get("warc-payload-digest", "").partition(":")[2] or None
    return (
        h.get("warc-record-id"), h.get("warc-type"), h.get("warc-target-uri"), h.get("warc-refers-to"),
        digest, size if revisit else len(payload), None if revisit else payload,
    )


def read_records(index: DataFrame) -> DataFrame:
    """The records that an index (or a selection of its rows) points to, one range read each.

    A revisit has no payload; its size and digest are those of the payload it refers to.
    """

    def read(batches):
        opened, name = None, None
        for batch in batches:
            rows, held = [], 0
            for archive, offset, length in zip(*(batch[c].to_pylist() for c in ("archive", "offset", "length"))):
                if archive != name:
                    store, at = store_of(archive)
                    opened, name = store.open_input_file(at), archive
                opened.seek(offset)
                rows.append(_record(opened.read(length)))
                held += len(rows[-1][-1] or b"")
                if held > 32 * CHUNK:
                    yield _batch(rows, RECORD)
                    rows, held = [], 0
            yield _batch(rows, RECORD)

    cores = index.sparkSession.sparkContext.defaultParallelism
    stored = index.agg(F.sum("length")).first()[0] or 0
    parts = max(cores, -(-stored // (128 * CHUNK)))
    spread = index.select("archive", "offset", "length").repartitionByRange(parts, "archive", "offset")
    return spread.sortWithinPartitions("archive", "offset").mapInArrow(read, RECORD)
