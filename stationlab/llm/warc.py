"""Writing pages to WARC archives and reading archives back.

Each record is one gzip member, so archives can be read from any record on.
Records with a payload seen before are written as revisits without it. The
reader streams an archive: it inflates one member after the other in small
steps, takes each block by its Content-Length and checks its digest.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.lookups import attach

# Compressed size after which a task starts its next archive.
ARCHIVE_BYTES = 1 << 30
_CHUNK = 1 << 20
_DATE = "1970-01-01T00:00:00Z"
RECORD_URN = "urn:x-page:"


class WarcError(ValueError):
    """An archive that is cut short, badly framed or altered."""


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _header_value(text: str) -> str:
    """A header value must stay on its line."""
    return " ".join(text.split())


def format_record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member: a response, or a revisit if ``refers_to`` names an earlier record.

    A revisit keeps the HTTP header, whose Content-Length is that of the
    full payload, and leaves the payload out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if refers_to else 'response'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {_DATE}",
        "Content-Type: application/http;msgtype=response",
        f"WARC-Payload-Digest: sha1:{_digest(payload)}",
        f"WARC-Block-Digest: sha1:{_digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header_value(url)}")
    if refers_to:
        lines.append(f"WARC-Refers-To: <{refers_to}>")
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    deflate = zlib.compressobj(6, wbits=31)
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return deflate.compress(head + block + b"\r\n\r\n") + deflate.flush()


def gzip_members(stream: BinaryIO) -> Iterator[bytes]:
    """The inflated content of each gzip member of a stream, read ``_CHUNK`` bytes at a time."""
    rest = b""
    while rest := rest or stream.read(_CHUNK):
        inflate, parts = zlib.decompressobj(wbits=31), []
        while not inflate.eof:
            if not rest and not (rest := stream.read(_CHUNK)):
                raise WarcError("the archive ends inside a record")
            try:
                parts.append(inflate.decompress(rest))
            except zlib.error as error:
                raise WarcError(f"broken gzip member: {error}") from error
            rest = inflate.unused_data
        yield b"".join(parts)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(member: bytes) -> dict:
    """The fields of one record of any type; raises ``WarcError`` if its frame or a digest is wrong.

    The payload is what follows the HTTP header, if the block has one. What a
    record does not state is null: many have no payload digest, and a revisit
    may not tell the size of what it refers to.
    """
    head, found, rest = member.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/"):
        raise WarcError("a record does not begin with a WARC header")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "content-length"} - fields.keys()
    if missing or not fields["content-length"].isdecimal():
        raise WarcError(f"a record lacks a valid {', '.join(sorted(missing)) or 'content-length'}")
    length = int(fields["content-length"])
    block, tail = rest[:length], rest[length:]
    if len(block) != length or tail != b"\r\n\r\n":
        raise WarcError("a block does not have its stated length")
    if not _matches(fields.get("warc-block-digest"), block):
        raise WarcError("a block does not match its digest")
    kind, digest, stated = fields["warc-type"], fields.get("warc-payload-digest"), None
    payload = block
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _fields(http).get("content-length", "")
    if kind == "revisit":
        payload = None
    elif not _matches(digest, payload):
        raise WarcError("a payload does not match its digest")
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "url": fields.get("warc-target-uri"),
        "record_type": kind,
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest and digest.removeprefix("sha1:"),
        "payload_bytes": len(payload) if payload is not None else int(stated) if stated and stated.isdecimal() else None,
        "payload": payload,
    }


def _matches(digest: str | None, content: bytes) -> bool:
    """Whether content has a SHA-1 digest; other kinds and missing ones are not checked."""
    return digest is None or not digest.startswith("sha1:") or digest == f"sha1:{_digest(content)}"


def _open(uri: str) -> tuple[pa.fs.FileSystem, str]:
    if uri.startswith("file:"):
        uri = "file:///" + uri.removeprefix("file:").lstrip("/")
    return pa.fs.FileSystem.from_uri(uri)


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write one record per page to ``.warc.gz`` files under ``folder`` and return their list.

    The result has ``path`` and ``records`` per archive and is itself kept in
    ``<folder>/archives``; files of tasks that failed midway are not on it.
    Of pages with equal payloads the one with the smallest id is a response
    and the others refer to it. A null ``html`` is an empty payload, a null
    ``url`` is left out. Page ids must be unique.
    """
    page = pages.select(
        F.col(page_id).cast("string").alias("name"), F.col(page_id).alias("id"), F.col(url).alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("html"),
    ).withColumn("digest", F.unhex(F.sha1("html")))
    firsts = page.groupBy("digest").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    marked = attach(page, firsts, "digest", "id").select(
        "name", "url", "html", F.when(F.col("first") != F.col("id"), F.col("first").cast("string")).alias("refers")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = _open(folder)
        stream, path, size, records = None, "", 0, 0

        def close() -> pa.RecordBatch:
            stream.close()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [records]})

        for batch in batches:
            for row in batch.to_pylist():
                if stream is None:
                    path, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    stream = fs.open_output_stream(f"{base}/{path}", compression=None)
                refers = row["refers"] and RECORD_URN + row["refers"]
                record = format_record(RECORD_URN + row["name"], row["url"], row["html"].encode(), refers)
                stream.write(record)
                size += len(record)
                records += 1
                if size >= ARCHIVE_BYTES:
                    yield close()
                    stream = None
        if stream is not None:
            yield close()

    _open(folder)[0].create_dir(_open(folder)[1])
    marked.mapInArrow(write, "path string, records long").write.parquet(f"{folder}/archives")
    return pages.sparkSession.read.parquet(f"{folder}/archives")


RECORD = "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long"


def read_archives(archives: DataFrame, payload: bool = True) -> DataFrame:
    """One row per record of the archives whose locations ``archives`` has in ``path``.

    An archive is read by one task, as a stream. ``payload`` (null for
    revisits) is left out on request. A damaged archive is an error.
    """
    names = [f.split()[0] for f in RECORD.split(", ")] + ["payload"] * payload
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(n, types.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column(0).to_pylist():
                fs, path = _open(uri)
                with fs.open_input_stream(path, compression=None) as stream:
                    rows, size = [], 0
                    for member in gzip_members(stream):
                        record = parse_record(member)
                        rows.append({n: record[n] for n in names})
                        size += len(member) if payload else 500
                        if size > 8 * _CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path")
    # With a stated number of tasks Spark does not join them, as it would for so short a list.
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(read, RECORD + ", payload binary" * payload)


def page_of(record_id: Column) -> Column:
    """The page id in a record id written by ``write_archives``, as text."""
    return F.substring(record_id, len(RECORD_URN) + 1, 1 << 20)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages to archives under ``folder`` and read every record back."""
    return read_archives(write_archives(pages, folder), payload=False)
