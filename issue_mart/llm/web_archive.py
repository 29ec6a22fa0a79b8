"""Web pages as WARC archives, and a reader that salvages damaged ones.

Records of equal payloads are stored once: the page with the largest id is a
``response``, the others are ``revisit`` records that refer to it. Spark
writes the archives, so they can lie in any store that Spark can write to.
Every record is a gzip member of its own, so damage to one leaves the others
readable.

The reader checks every record. Where a check fails, it keeps what precedes the
fault, looks for the next compressed member or version line, goes on from
there, and logs the bytes it had to leave out.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issue_mart.llm.storage import stored

VERSION = "WARC/1.1"
#: Shorter payloads are always stored in full.
REVISIT_BYTES = 1000
#: The reader holds an archive in memory, so the writer begins a new one after so many runs of records.
ARCHIVE_RUNS = 4
#: Compressed bytes after which a run of records ends; one record may be longer.
RUN_BYTES = 16_000_000
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
END = "\r\n\r\n"
MEMBER = b"\x1f\x8b\x08"
#: Compressed bytes that are unpacked at a time.
STEP = 65536
#: Unpacked bytes after which the reader hands on the records it has found.
BATCH_BYTES = 16_000_000

_version = re.compile(rb"WARC/1\.[01]\r\n")
FIELDS = "record_id string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``.

    A null html is an empty payload and a null url an empty address. Rows that
    repeat a page id each get a record. An empty table gives no records.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("bytes"))
    long_ones = stored(rows.where(F.col("bytes") >= REVISIT_BYTES).select("page_id", "digest"), "page-digests")
    shared = long_ones.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    revisits = stored(long_ones.join(shared, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    rows = rows.join(revisits, ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    block = F.when(again, "").otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    length = F.when(again, 0).otherwise(F.col("bytes") + len(HTTP_HEAD))
    lines = [
        F.lit(VERSION),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), F.col("bytes").cast("string")),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    record = F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block, F.lit(END))
    packed = rows.select(record.cast("binary").alias("value")).mapInArrow(_packed, "value binary")
    packed.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", ARCHIVE_RUNS).text(folder, compression="none", lineSep="\0")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of records, each a gzip member, without the last byte, a zero, which the text writer adds as the end of the line."""

    def run(members: list[bytes]) -> pa.RecordBatch:
        # The last byte counts units of 16 MB; behind a longer record, an empty member gives the zero.
        data = b"".join([*members, zlib.compress(b"", wbits=31)] if members[-1][-1] else members)[:-1]
        return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["value"])

    members, size = [], 0
    for rows in batches:
        for record in rows.column(0):
            members.append(zlib.compress(record.as_buffer(), wbits=31))
            size += len(members[-1])
            if size >= RUN_BYTES:
                yield run(members)
                members, size = [], 0
    if members:
        yield run(members)


def members(data: bytes) -> Iterator[tuple[int, bytes, tuple[int, int, str] | None]]:
    """``(offset, content, gap)`` of each part of an archive: plain bytes as they are, compressed members unpacked.

    A damaged member gives its content up to the fault, and as ``gap`` the start
    and end of the bytes of ``data`` that were left out, with the reason.
    """
    at = 0
    while at < len(data):
        if data[at : at + 2] != MEMBER[:2]:
            end = data.find(MEMBER, at) if not _version.match(data, at) else -1
            end = len(data) if end < 0 else end
            yield at, data[at:end], None
            at = end
            continue
        content, end, fault = _unpacked(data, at)
        if fault:
            # A damaged member may have been read on into the next one, so that is looked for from the start.
            after = data.find(MEMBER, at + 2)
            after = len(data) if after < 0 else after
            yield at, content, (min(end, after), after, fault)
            at = after
        else:
            yield at, content, None
            at = end


def _unpacked(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content of the member at ``at``, where it ends or fails, and the fault."""
    unpack, parts, seen = zlib.decompressobj(31), [], at
    try:
        while seen < len(data) and not unpack.eof:
            parts.append(unpack.decompress(data[seen : seen + STEP]))
            seen += STEP
    except zlib.error:
        # The failing call returned nothing: unpack its bytes again, one at a time, up to the fault.
        again = zlib.decompressobj(31)
        for k in range(at, seen, STEP):
            again.decompress(data[k : k + STEP])
        try:
            while seen < len(data):
                parts.append(again.decompress(data[seen : seen + 1]))
                seen += 1
        except zlib.error:
            return b"".join(parts), seen, "damaged member"
    end = min(seen, len(data)) - len(unpack.unused_data)
    return b"".join(parts), end, None if unpack.eof else "member cut short"


def records(content: bytes) -> Iterator[tuple[int, int, dict | None, str | None]]:
    """``(start, end, record, fault)``: every sound record, and every gap between them with its reason."""
    at = 0
    while at < len(content):
        record, end, fault = _record(content, at)
        if fault:
            later = _version.search(content, at + 1)
            end = later.start() if later else len(content)
        yield at, end, record, fault
        at = end


def _record(content: bytes, at: int) -> tuple[dict | None, int, str | None]:
    head_end = content.find(b"\r\n\r\n", at)
    if not _version.match(content, at) or head_end < 0:
        return None, at, "no version line" if head_end >= 0 else "no end of header"
    lines = content[at:head_end].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    if not fields.get("content-length", "").isdecimal():
        return None, at, "no length"
    start = head_end + 4
    end = start + int(fields["content-length"])
    if content[end : end + 4] != b"\r\n\r\n":
        return None, at, "wrong length"
    payload = content[start:end]
    if payload.startswith(b"HTTP/") or fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    digest = fields.get("warc-payload-digest")
    revisit = fields.get("warc-type") == "revisit"
    if digest is not None and not revisit and not _has_digest(payload, digest):
        return None, at, "wrong digest"
    name = lambda field: fields[field].strip("<>").removeprefix("urn:page:") if field in fields else None
    length = fields.get("x-payload-length", "")
    size = int(length) if revisit and length.isdecimal() else len(payload)
    values = (name("warc-record-id"), fields.get("warc-type"), name("warc-refers-to"), digest and digest.removeprefix("sha1:"), size, payload)
    return dict(zip(("record_id", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"), values, strict=True)), end + 4, None


def _has_digest(payload: bytes, given: str) -> bool:
    """Whether ``given``, such as ``sha1:`` and a hexadecimal or Base32 value, fits; other kinds than these cannot be checked."""
    kind, _, value = given.partition(":")
    kind = kind.lower().replace("-", "")
    if kind not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(kind, payload).digest()
    return value.lower().rstrip("=") in (digest.hex(), base64.b32encode(digest).decode().lower().rstrip("="))


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True, pattern: str = "*") -> DataFrame:
    """Every sound record below ``folder``, and a row with ``fault`` for every gap.

    Files whose names fit ``pattern`` are read, also those in folders within;
    Spark leaves out names that begin with a dot or an underscore. A payload is
    checked against its digest where the record has one.
    Gaps have null record fields. ``member`` is the byte offset of the member in
    the file; ``start`` and ``end`` are offsets within its content, but for the
    faults 'damaged member' and 'member cut short' they are those of the lost
    bytes in the file. An empty archive gives no rows.
    """
    names = [f.split()[0] for f in FIELDS.split(", ")]
    kinds = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.binary()]

    def table(path, found):
        columns = [pa.array([r.get(n) if with_payload or n != "payload" else None for _, _, _, r, _ in found], k) for n, k in zip(names, kinds, strict=True)]
        place = [pa.array([path] * len(found), pa.string())] + [pa.array([x[k] for x in found], pa.int64()) for k in (0, 1, 2)]
        return pa.RecordBatch.from_arrays([*columns, *place, pa.array([x[4] for x in found], pa.string())], names=[*names, "file", "member", "start", "end", "fault"])

    def parsed(batches):
        for batch in batches:
            for path, data in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found, held = [], 0
                for offset, content, gap in members(data.as_py()):
                    found += [(offset, a, b, r or {}, fault) for a, b, r, fault in records(content)]
                    if gap:
                        found.append((offset, gap[0], gap[1], {}, gap[2]))
                    held += len(content)
                    if held >= BATCH_BYTES:
                        yield table(path, found)
                        found, held = [], 0
                yield table(path, found)

    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", True).load(folder).select("path", "content")
    return files.mapInArrow(parsed, f"{FIELDS}, file string, member long, start long, end long, fault string")
