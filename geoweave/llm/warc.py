"""WARC archives: written from a table of pages, read back record by record.

Each record is one gzip member. The reader decompresses incrementally, frames records by their
content length and checks every payload against its digest, so it holds one record at a time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoweave.llm import shared

#: Equal payloads of at least so many bytes are stored once and revisited.
REVISIT_BYTES = 100
#: A new archive file is begun after so many compressed bytes.
FILE_BYTES = 64 << 20
READ_BYTES = 1 << 16
#: Tasks that read archives, at most; each then reads several files, one after the other.
READ_TASKS = 20_000

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_DATE = "2026-01-01T00:00:00Z"


@dataclass
class Record:
    """A record; the names of its headers are in lower case. One that isn't an HTTP message is all payload."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared location, named as Spark names it."""
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", re.sub(r"^(?:file:)?/+", "file:///", uri)))


def _lines(headers: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None).encode() + b"\r\n"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member; a revisit has the HTTP headers of its response but no payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _lines({"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = b"WARC/1.1\r\n" + _lines({
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": ARCHIVE_DATE,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The decompressed chunks of each gzip member."""
    rest = stream.read(READ_BYTES)
    while rest:
        unpacker = zlib.decompressobj(wbits=31)

        def chunks(unpacker=unpacker) -> Iterator[bytes]:
            nonlocal rest
            while not unpacker.eof:
                if not rest and not (rest := stream.read(READ_BYTES)):
                    raise ValueError("the archive ends inside a record")
                yield unpacker.decompress(rest)
                rest = unpacker.unused_data
            rest = rest or stream.read(READ_BYTES)

        yield chunks()


def _headers(block: bytes) -> dict[str, str]:
    """Headers after the first line; a line that begins with white space goes on with the one before."""
    lines = re.sub(r"\r\n[ \t]+", " ", block.decode("utf-8", "replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _has_digest(payload: bytes, labelled: str) -> bool:
    """Whether a digest such as ``sha1:...``, in hexadecimal or base 32, is that of the payload."""
    name, _, value = labelled.partition(":")
    found = hashlib.new(name.replace("-", "").lower(), payload).digest()
    return value.lower() in (found.hex(), base64.b32encode(found).decode().lower())


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of an archive, in order. Wrong lengths and digests raise ``ValueError``.

    A payload is checked if its record states a digest, by any algorithm that ``hashlib`` knows.
    """
    for chunks in _members(stream):
        data = bytearray()
        for chunk in chunks:
            data += chunk
        if not data.startswith(b"WARC/"):
            raise ValueError("a record does not begin with its version")
        body = data.index(b"\r\n\r\n") + 4
        headers = _headers(bytes(data[: body - 4]))
        end = body + int(headers["content-length"])
        if data[end:] != b"\r\n\r\n":
            raise ValueError(f"{headers['warc-record-id']}: wrong content length")
        http, start = {}, body
        if headers.get("content-type", "").startswith("application/http"):
            start = data.index(b"\r\n\r\n", body) + 4
            http = _headers(bytes(data[body : start - 4]))
        record = Record(headers, http, bytes(data[start:end]))
        stated = headers.get("warc-payload-digest")
        if stated and headers["warc-type"] != "revisit" and not _has_digest(record.payload, stated):
            raise ValueError(f"{headers['warc-record-id']}: wrong payload digest")
        yield record


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``page_id, url, html`` rows as archives in ``folder``; returns each file's ``path`` and ``records``.

    A NULL page has an empty payload. Of equal payloads of at least ``REVISIT_BYTES`` bytes, the
    smallest ``page_id`` becomes the response (every row that has it) and the others revisit it.
    Every attempt of a task writes files of its own; only those of finished tasks are returned.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    keyed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (
        keyed.where(F.length("payload") >= REVISIT_BYTES)
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", "first")
    )
    records = keyed.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, written, count = None, "", 0, 0
        done: list[tuple[str, int]] = []
        for batch in batches:
            for values in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                if out is None:
                    path, written, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    system, local = _open(path)
                    system.create_dir(local.rsplit("/", 1)[0])
                    out = system.open_output_stream(local, compression=None)
                member = record_bytes(*(v.as_py() for v in values))
                out.write(member)
                written, count = written + len(member), count + 1
                if written >= FILE_BYTES:
                    out.close()
                    out = None
                    done.append((path, count))
        if out is not None:
            out.close()
            done.append((path, count))
        yield pa.RecordBatch.from_pylist([{"path": p, "records": n} for p, n in done], pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return shared.stored(records.mapInArrow(write, "path string, records long"), "archives")


def read_archives(files: DataFrame) -> DataFrame:
    """One row for each record of archives from ``write_archives``, whose files are in column ``path``.

    Each file is read by one task, and the files are dealt evenly to up to ``READ_TASKS`` tasks.
    ``payload`` is empty for a revisit; ``payload_bytes`` and ``payload_digest`` are those of the
    response that it refers to.
    """
    schema = pa.schema([
        ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
        ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
    ])

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, local = _open(path)
            with system.open_input_stream(local, compression=None) as stream:
                rows, held = [], 0
                for r in read_records(stream):
                    rows.append((
                        page(r.headers["warc-record-id"]), int(r.http_headers["content-length"]),
                        r.headers["warc-payload-digest"].removeprefix("sha256:"), r.headers["warc-type"],
                        page(r.headers.get("warc-refers-to")), r.payload,
                    ))
                    held += len(r.payload)
                    if held >= 4 << 20 or len(rows) >= 4096:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    # Without a number, Spark would merge partitions that hold nothing but paths.
    tasks = max(1, min(files.count(), READ_TASKS))
    return files.select("path").repartition(tasks).mapInArrow(read, fields)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to archives and read back, as its record's type, size, digest and reference."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    return read_archives(write_archives(pages, shared.new_folder(spark, "warc"))).drop("payload")
