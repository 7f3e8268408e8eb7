"""Web pages as WARC archives: a distributed writer and a reader that salvages damaged files.

The writer makes one record for each page. A payload that equals that of another
page is stored once; the other pages become ``revisit`` records that refer to it.
Every record is a gzip member of its own, as archive readers expect, and tasks write
their files through Spark, so a lost executor leaves no half-written archive.

The reader takes whole files and checks each record's lengths and SHA-1 digests.
After a failed check it searches for the next gzip member or version line that can be
read, goes on there, and reports the bytes in between.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import ensure_checkpoint_dir, table_path

LEAST_SHARED_BYTES = 1000
"""Payloads below this size are stored again for each page."""

INFLATED_BYTES = 4096
"""Compressed bytes read at a time, so that a short record costs no copy of the rest of its file."""

MEMBER_START = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/\d\.\d\r\n")
HTTP_HEADERS_END = re.compile(rb"\r?\n\r?\n")
CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n")
EMPTY_MEMBER = gzip.compress(b"", mtime=0).decode("latin-1")
"""Stands between records where the file writer needs a separator; readers skip it."""


def plan_records(pages: DataFrame, least_shared: int = LEAST_SHARED_BYTES) -> DataFrame:
    """``page_id, url, html, digest, payload_bytes, refers_to`` for each page; ``refers_to`` is null for responses.

    Of pages with the same payload of at least ``least_shared`` bytes, the one with the
    largest id is the response. Payloads are compared by SHA-1 digest and length. The
    comparison moves ids and digests only; page contents are dealt out evenly by id.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(html).alias("digest"),
                         F.octet_length(html).cast("long").alias("payload_bytes"))
    large = pages.where(F.col("payload_bytes") >= least_shared).select("page_id", "digest", "payload_bytes")
    shared = large.groupBy("digest", "payload_bytes").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")) \
        .where("n > 1").select("digest", "payload_bytes", "kept")
    revisits = large.join(shared, ["digest", "payload_bytes"]).where("page_id != kept").select(
        "page_id", F.col("kept").alias("refers_to")).distinct()
    return pages.join(revisits, "page_id", "left")


def _record(page: dict, captured_at: str) -> bytes:
    """One WARC record."""
    revisit = page["refers_to"] is not None
    page_id = "unknown" if page["page_id"] is None else page["page_id"]
    payload = b"" if revisit else (page["html"] or "").encode()
    # Control characters, which would end the header line, are percent-encoded.
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {captured_at}",
             *([f"WARC-Target-URI: {url}"] if url else []), f"WARC-Payload-Digest: sha1:{page['digest']}",
             f"X-Payload-Length: {page['payload_bytes']}",
             *([f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
             "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z",
                   least_shared: int = LEAST_SHARED_BYTES) -> None:
    """Write ``pages`` (``page_id, url, html``) as ``.warc.gz``-format files into the new folder ``folder``.

    A null page is an empty payload and a null address leaves its header out. Repeated
    rows with one id each give a record. A page without an id is a response of its own,
    with the record id ``<urn:page:unknown>``. Further columns are ignored.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                records = [gzip.compress(_record(page, captured_at), 6, mtime=0)
                           for page in batch.slice(start, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["value"])

    records = plan_records(pages, least_shared).mapInArrow(run, "value binary")
    records.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1").option(
        "lineSep", EMPTY_MEMBER).text(folder)


def _has_digest(label: str, content: bytes) -> bool:
    """Whether ``label`` is the SHA-1 digest of ``content``, in hex or base32; digests of other kinds are not checked."""
    kind, _, value = label.partition(":")
    digest = hashlib.sha1(content).digest() if kind.lower() == "sha1" else b""
    return not digest or value.upper() in (digest.hex().upper(), base64.b32encode(digest).decode())


def _join_chunks(body: bytes) -> bytes:
    """Content of an HTTP body in chunked transfer coding; a body in another form has none."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        at = size.end() + int(size[1], 16)
        if at == size.end():
            break
        parts.append(body[size.end(): at])
        at += 2
    return b"".join(parts)


def _has_payload_digest(label: str, headers: dict[str, str], block: bytes) -> bool:
    """Whether ``label`` is the digest of a record's payload: the HTTP body if the block is an HTTP message.

    Crawlers take the digest of a chunked body either as it was sent or joined.
    """
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return _has_digest(label, block)
    end = HTTP_HEADERS_END.search(block)
    body = block[end.end():] if end else b""
    return _has_digest(label, body) or (CHUNK_SIZE.match(body) is not None and _has_digest(label, _join_chunks(body)))


def parse_record(data: bytes, start: int = 0) -> tuple[dict[str, str], bytes, int] | None:
    """Headers, block and end of the record at ``start``; None if it fails a check."""
    if not VERSION_LINE.match(data, start):
        return None
    head = data.find(b"\r\n\r\n", start)
    if head < 0:
        return None
    headers = {}
    for line in data[start:head].split(b"\r\n")[1:]:
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        headers[name.decode("latin-1").strip().lower()] = value.decode("utf-8", "replace").strip()
    length = headers.get("content-length", "")
    if not re.fullmatch(r"\d+", length):
        return None
    end = head + 4 + int(length)
    block = data[head + 4: end]
    if data[end: end + 4] != b"\r\n\r\n":
        return None
    if not _has_digest(headers.get("warc-block-digest", ""), block):
        return None
    if headers.get("warc-type") == "response" \
            and not _has_payload_digest(headers.get("warc-payload-digest", ""), headers, block):
        return None
    return headers, block, end + 4


def inflate(data: bytes, start: int) -> tuple[bytes, int] | None:
    """Content and end of the gzip member at ``start``; None if it is damaged or cut short."""
    inflater, parts, at = zlib.decompressobj(31), [], start
    while not inflater.eof and at < len(data):
        try:
            parts.append(inflater.decompress(data[at: at + INFLATED_BYTES]))
        except zlib.error:
            return None
        at = min(at + INFLATED_BYTES, len(data))
    return (b"".join(parts), at - len(inflater.unused_data)) if inflater.eof else None


def _records(content: bytes) -> Iterator[tuple[dict[str, str] | None, bytes]]:
    """Headers and block of each record in the content of a gzip member; headers are None for a gap between sound ones."""
    at = lost = 0
    while at < len(content):
        if record := parse_record(content, at):
            if lost < at:
                yield None, b""
            yield record[:2]
            at = lost = record[2]
        else:
            line = VERSION_LINE.search(content, at + 1)
            at = line.start() if line else len(content)
    if lost < at:
        yield None, b""


def salvage(data: bytes) -> Iterator[tuple[int, int, dict[str, str] | None, bytes]]:
    """Start, end, headers and payload of each record of an archive, in order.

    Works on gzip members and on plain records. Headers are None for a stretch of bytes
    that holds no sound record; such stretches are as short as the next sound record allows.
    All records and gaps inside one gzip member have the start and end of that member.
    """
    at = lost = 0
    while at < len(data):
        found, end = [], at
        if data.startswith(MEMBER_START, at):
            if member := inflate(data, at):
                content, end = member
                found = list(_records(content))
                if found == [(None, b"")]:
                    at = end
                    continue
        elif record := parse_record(data, at):
            found, end = [record[:2]], record[2]
        if end > at:
            if lost < at:
                yield lost, at, None, b""
            for headers, payload in found:
                yield at, end, headers, payload
            at = lost = end
        else:
            member = data.find(MEMBER_START, at + 1)
            line = VERSION_LINE.search(data, at + 1)
            at = min(member if member >= 0 else len(data), line.start() if line else len(data))
    if lost < len(data):
        yield lost, len(data), None, b""


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records and quarantined gaps of all archives in ``folder``.

    Columns: ``file``, ``start`` and ``end`` (bytes), ``record_type``, ``record_id``,
    ``url``, ``refers_to``, ``payload_digest``, ``payload_bytes`` (of the full payload,
    also for revisits) and ``payload``, which for HTTP messages includes their headers. A gap has ``record_type`` ``quarantined`` and
    nulls for what is unknown. An empty file has no rows. A file is read whole by one task.
    """
    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()),
                        ("record_type", pa.string()), ("record_id", pa.string()), ("url", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload", pa.binary())])

    def rows(path: str, data: bytes) -> Iterator[dict]:
        for start, end, headers, payload in salvage(data):
            row = {"file": path, "start": start, "end": end, "record_type": "quarantined"}
            if headers is not None:
                length = headers.get("x-payload-length", "")
                row |= {"record_type": headers.get("warc-type"), "record_id": headers.get("warc-record-id"),
                        "url": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"),
                        "payload_digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        "payload_bytes": int(length) if length.isdigit() else len(payload), "payload": payload}
            yield row

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                some, size = [], 0
                for row in rows(path.as_py(), content.as_py()):
                    some.append(row)
                    size += len(row.get("payload") or b"")
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(some, schema=schema)
                        some, size = [], 0
                if some:
                    yield pa.RecordBatch.from_pylist(some, schema=schema)

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return files.mapInArrow(run, "file string, start long, end long, record_type string, record_id string, "
                                 "url string, refers_to string, payload_digest string, payload_bytes long, "
                                 "payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC archives, read these back, and return what the records say of each page."""
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), folder)
    page = r"^<urn:page:(-?\d+)>$"
    return read_archives(spark, folder).where("record_type != 'quarantined'").select(
        F.regexp_extract("record_id", page, 1).try_cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.regexp_extract("refers_to", page, 1).cast("long").alias("refers_to"))
