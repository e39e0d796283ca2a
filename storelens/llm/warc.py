"""Writes records as WARC archives and reads archives back, damaged ones included.

Every record is a gzip member of its own. Of records with equal payloads one
holds the payload and the others revisit it.

The reader checks each member and record: gzip's checksum, the stated length,
the closing blank lines and the digests. Where a check fails, it looks for the
next place at which a valid member or record starts and goes on from there, so
a fault costs only the records it touches. The bytes in between are returned
as gaps, with their place and the check that failed.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm.storage import saved

#: Compressed bytes after which the writer starts a new archive, and bytes of payloads the reader returns at once.
ARCHIVE_BYTES, BATCH_BYTES = 8_000_000, 4_000_000
_PIECE = 65_536
_ID = "urn:record:"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_OR_VERSION = re.compile(rb"\x1f\x8b\x08|" + _VERSION.pattern)
#: A gzip member without content, in one character for each byte. It closes every archive, as Spark's writer puts a mark after every row.
_EMPTY_MEMBER = zlib.compress(b"", wbits=31).decode("latin-1")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _one_line(value: str) -> str:
    """A URL without characters that would end its header."""
    return quote(value, safe="".join(map(chr, range(33, 127))))


def record(id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit of the record ``refers_to`` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{_ID}{quote(id or '', safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else _one_line(url),
        "WARC-Refers-To": f"<{_ID}{quote(refers_to, safe='')}>" if refers_to else None,
        "WARC-Profile": _SAME_PAYLOAD if refers_to else None,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _archives(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    members, held = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("id", "url", "payload", "refers_to")), strict=True):
            members.append(zlib.compress(record(*(value.as_py() for value in row), date), wbits=31))
            held += len(members[-1])
            if held >= ARCHIVE_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], names=["archive"])
                members, held = [], 0
    if members:
        yield pa.RecordBatch.from_arrays([pa.array([b"".join(members)])], names=["archive"])


def write(records: DataFrame, folder: str, least: int = 1000, id: str = "id", url: str = "url", payload: str = "payload") -> None:
    """Write ``records`` as archives into ``folder``, which must not exist.

    Of records with equal payloads of at least ``least`` bytes, the one with
    the greatest identifier is a response and the others revisit it. Shorter
    ones are all responses. NULL payloads count as empty. A NULL identifier
    reads back as NULL, and such a record is never revisited; rows that repeat
    an identifier and its payload are alike. An empty table gives no records.
    Other columns don't matter.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = records.select(F.col(id).alias("id"), F.col(url).alias("url"), body.alias("payload"))
    rows = rows.withColumn("size", F.octet_length("payload")).withColumn("digest", F.sha2("payload", 256))
    groups = rows.where(F.col("size") >= least).groupBy("digest").agg(F.max("id").alias("first"), F.count(F.lit(1)).alias("n"))
    # Stored first, so that the join below can be split where one payload has very many records.
    groups = saved(groups.where(F.col("n") > 1).select(F.col("digest").alias("held"), "first"), "payloads")
    # Payloads that no record revisits have keys of their own, spread over all tasks.
    key = F.when(F.col("size") >= least, F.col("digest")).otherwise(F.concat(F.lit("-"), F.xxhash64("id", "digest").cast("string")))
    revisited = F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string"))
    linked = rows.withColumn("key", key).join(groups, F.col("key") == F.col("held"), "left")
    linked = linked.select(F.col("id").cast("string").alias("id"), "url", "payload", revisited.alias("refers_to"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = linked.mapInArrow(lambda batches: _archives(batches, date), "archive binary").select(F.col("archive").cast("string"))
    archives.write.options(lineSep=_EMPTY_MEMBER, encoding="ISO-8859-1", maxRecordsPerFile=1, compression="none").text(folder)


class DamagedError(ValueError):
    """What is at this place in an archive fails a check."""


@dataclass
class Record:
    """A record that passed its checks."""

    type: str
    id: str | None
    url: str | None
    refers_to: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.split(b":", 1) for line in lines.split(b"\r\n") if b":" in line)
    return {name.strip().decode("latin-1").lower(): value.strip().decode("utf-8", "replace") for name, value in pairs}


def _hex(stated: str) -> tuple[str, str]:
    """Algorithm and digest of a header, which holds it in base 32 or 16."""
    algorithm, _, value = stated.partition(":")
    try:
        size = hashlib.new(algorithm.lower()).digest_size
        return algorithm.lower(), value.lower() if len(value) == 2 * size else base64.b32decode(value.upper()).hex()
    except ValueError:
        raise DamagedError("digest is not readable") from None


def _named(uri: str | None) -> str | None:
    """The identifier that a record was written with; other writers' URIs stay as they are."""
    uri = (uri or "").strip("<>")
    return (unquote(uri.removeprefix(_ID)) if uri.startswith(_ID) else uri) or None


def _record(data: bytes, at: int) -> tuple[Record, int]:
    """The record that starts at a place, and where it ends."""
    line = _VERSION.match(data, at)
    closed = data.find(b"\r\n\r\n", at)
    if not line or closed < 0:
        raise DamagedError("no record starts here")
    headers = _headers(data[line.end() : closed])
    if not (length := headers.get("content-length", "")).isdecimal():
        raise DamagedError("record states no length")
    start, end = closed + 4, closed + 4 + int(length)
    if data[end : end + 4] != b"\r\n\r\n":
        raise DamagedError("record does not end where it states")
    block = payload = data[start:end]
    http = {}
    if headers.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        http = _headers(head)
    revisit = headers.get("warc-type") == "revisit"
    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (not revisit)
    for name, held in checks:
        if name in headers:
            algorithm, stated = _hex(headers[name])
            if hashlib.new(algorithm, held).hexdigest() != stated:
                raise DamagedError(f"{name} does not match")
    if revisit:  # the payload lies in the record it refers to
        stated = http.get("content-length", "")
        size = int(stated) if stated.isdecimal() else size
        digest = _hex(headers["warc-payload-digest"])[1] if "warc-payload-digest" in headers else digest
    names = (_named(headers.get(name)) for name in ("warc-record-id", "warc-target-uri", "warc-refers-to"))
    return Record(headers.get("warc-type", ""), *names, size, digest, payload), end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member that starts at a place, and where it ends."""
    unpacking, content = zlib.decompressobj(wbits=31), []
    try:
        for k in range(at, len(data), _PIECE):
            content.append(unpacking.decompress(data[k : k + _PIECE]))
            if unpacking.eof:
                return b"".join(content), min(k + _PIECE, len(data)) - len(unpacking.unused_data)
    except zlib.error:
        raise DamagedError("gzip member is damaged") from None
    raise DamagedError("gzip member is cut off")


def salvage(data: bytes, starts: re.Pattern = _MEMBER_OR_VERSION) -> Iterator[tuple[int, int, Record | str]]:
    """Start, end and record of all that is whole in an archive; a gap has the failed check in place of a record.

    The place of a record in a gzip member is that of the member. If a member
    is whole but its content isn't, the member's place is returned as a gap
    besides its whole records.
    """
    at, lost, failed = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at) and starts is _MEMBER_OR_VERSION:
                content, end = _member(data, at)
                found = [(at, end, one) for *_, one in salvage(content, _VERSION)]
            else:
                one, end = _record(data, at)
                found = [(at, end, one)]
        except DamagedError as error:
            if lost is None:
                lost, failed = at, str(error)
            later = starts.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if lost is not None:
            yield lost, at, failed
            lost = None
        yield from found
        at = end
    if lost is not None:
        yield lost, at, failed


_PLACE = [("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("gap", pa.string())]
_RECORD = [("type", pa.string()), ("id", pa.string()), ("url", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]


def read(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """All records of the archives under ``path``, and the gaps between them.

    Returns file, start, end, gap, type, id, url, refers_to, payload_bytes,
    payload_digest (SHA-1 in hex) and, if asked for, payload. ``gap`` names the
    failed check of bytes that hold no whole record and is NULL for records.
    Archives may be compressed by member or plain. A revisit states the size
    and digest of the payload it refers to. An empty file gives no rows. A
    task holds one whole archive, so archives should be of moderate size.
    """
    schema = pa.schema(_PLACE + _RECORD + [("payload", pa.binary())] * payloads)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column("path"), batch.column("content"), strict=True):
                held, size = [], 0
                for start, end, found in salvage(data.as_py()):
                    own = {"gap": found} if isinstance(found, str) else vars(found)
                    held.append({"file": file.as_py(), "start": start, "end": end} | {k: v for k, v in own.items() if payloads or k != "payload"})
                    size += 200 + (len(own.get("payload", b"")) if payloads else 0)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema=schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema=schema)

    columns = "file string, start bigint, end bigint, gap string, type string, id string, url string, refers_to string, payload_bytes bigint, payload_digest string"
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(rows, columns + ", payload binary" * payloads)
