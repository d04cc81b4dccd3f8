"""Web archives (WARC): a writer that stores equal payloads once, and a reader that salvages damaged files.

A record of UTF-8 content is a header, an empty line, the block and two line
ends. The writer compresses each record as a gzip member of its own, so damage
costs one record, and writes the members as lines of a text file, so it works on
every file system that Spark writes to. The reader takes whole files, compressed by record, by file or
not at all. Where a record or gzip member fails its checks, it searches for the
next version line or member that passes them, goes on from there and reports
the bytes in between as a gap.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsieve.llm.workers import ship_package

LINE = "\r\n"
MIN_SHARED_BYTES = 1000
RECORDS_PER_FILE = 2000
_HTTP = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}{LINE}"
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_ID = "urn:page:"
RECORD_COLUMNS = (
    "path string, start long, stop long, problem string, record_id string, record_type string, "
    "target_uri string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def _packed(record: bytes) -> bytes:
    """The record as a gzip member without the last byte, which is zero and ends the line.

    A member ends with the highest byte of its content's size. Where that isn't zero, an empty member follows.
    """
    data = gzip.compress(record, 6, mtime=0)
    return (data + gzip.compress(b"", mtime=0) if data[-1] else data)[:-1]


def _pack_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array([_packed(r.as_buffer()) for r in batch.column(0)], pa.binary())], ["value"])


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per row into a new folder of archives, each record compressed by itself.

    Of rows with equal payloads of 1000 bytes or more, the one with the largest
    key is stored as a response and the others as revisits of it; repeated rows
    with that key are all responses. NULL pages are empty payloads.
    """
    content = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), content.alias("html"))
    rows = rows.withColumns({"size": F.octet_length("html").cast("long"), "digest": F.sha1("html")})
    shared = (
        rows.filter(F.col("size") >= MIN_SHARED_BYTES).groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    rows = rows.join(shared, "digest", "left").withColumn("again", F.coalesce(F.col("id") < F.col("original"), F.lit(False)))
    field = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(LINE)), F.lit(""))
    name = lambda c: F.concat(F.lit(f"<{_ID}"), F.col(c).cast("string"), F.lit(">"))
    now = F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    block = F.when(F.col("again"), F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), "html"))
    record = F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        field("WARC-Type", F.when(F.col("again"), "revisit").otherwise("response")),
        field("WARC-Record-ID", F.coalesce(name("id"), F.lit(f"<{_ID}>"))),
        field("WARC-Date", now),
        field("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")),
        field("WARC-Refers-To", F.when(F.col("again"), name("original"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("X-Payload-Length", F.col("size").cast("string")),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(LINE),
        block,
        F.lit(LINE * 2),
    )
    ship_package(pages.sparkSession)
    members = rows.select(record.cast("binary").alias("value")).mapInArrow(_pack_records, "value binary")
    members.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("compression", "none").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(path)


def _record(data: bytes, start: int) -> tuple[int, dict[str, str], bytes] | None:
    """The record at this place if it passes all checks: its end, fields and payload."""
    head_end = data.find(b"\r\n\r\n", start)
    if not _VERSION.match(data, start) or head_end < 0:
        return None
    lines = data[start:head_end].decode("utf-8", "replace").split(LINE)[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    stop = head_end + 4 + int(length) if length.isdecimal() else -1
    if stop < 0 or data[stop : stop + 4] != b"\r\n\r\n":
        return None
    payload = data[head_end + 4 : stop]
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(b"\r\n\r\n")[2]
    kind, _, digest = fields.get("warc-payload-digest", "").partition(":")
    if fields.get("warc-type") != "revisit" and kind == "sha1" and len(digest) == 40:
        if hashlib.sha1(payload).hexdigest() != digest.lower():
            return None
    return stop + 4, fields, payload


def _member(data: bytes, start: int) -> tuple[int, bytes, bool]:
    """End and content of the gzip member at this place, and whether it is whole; a damaged one gives what comes before the damage."""
    unzip, parts, at = zlib.decompressobj(31), [], start
    try:
        while at < len(data) and not unzip.eof:
            parts.append(unzip.decompress(data[at : at + 4096]))
            at += 4096
    except zlib.error:
        return start, b"".join(parts), False
    return min(at, len(data)) - len(unzip.unused_data), b"".join(parts), unzip.eof


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """(start, stop, problem, fields, payload) of each record, and of each gap with its problem.

    Positions are those in the file; records inside a gzip member have the
    member's. A gap inside a member that is whole has the member's positions too.
    """
    at, bad_from = 0, None
    while at < len(data):
        found: list[tuple[int, int, str | None, dict[str, str], bytes]] = []
        stop = at
        if data.startswith(_MEMBER, at):
            end, content, whole = _member(data, at)
            for _, _, problem, fields, payload in salvage(content) if content else ():
                if problem is None or whole:
                    found.append((at, end if whole else at, problem, fields, payload))
            stop = end if whole else at
        elif record := _record(data, at):
            stop = record[0]
            found.append((at, stop, None, *record[1:]))
        if stop > at and bad_from is not None:
            yield bad_from, at, "unreadable bytes", {}, b""
            bad_from = None
        yield from found
        if stop > at:
            at = stop
        else:
            bad_from = at if bad_from is None else bad_from
            version = _VERSION.search(data, at + 1)
            places = [p for p in (data.find(_MEMBER, at + 1), version.start() if version else -1) if p >= 0]
            at = min(places, default=len(data))
    if bad_from is not None:
        yield bad_from, len(data), "unreadable bytes", {}, b""


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """A row per record of all archives in a folder, and a row with a ``problem`` per gap.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) describe the full payload;
    for a revisit they come from its header, and its ``payload`` is NULL. An
    empty file gives no rows.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,txt,warc}").load(path).select("path", "content")
    names = [part.split()[0] for part in RECORD_COLUMNS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for start, stop, problem, fields, payload in salvage(content.as_py()):
                    again = fields.get("warc-type") == "revisit"
                    size = int(fields.get("x-payload-length", -1)) if again else len(payload)
                    digest = fields.get("warc-payload-digest", "").partition(":")[2] if again else hashlib.sha1(payload).hexdigest()
                    rows.append((
                        name.as_py(), start, stop, problem, fields.get("warc-record-id"), fields.get("warc-type"),
                        fields.get("warc-target-uri"), fields.get("warc-refers-to"), *((None, None) if problem else (size, digest)),
                        payload if payloads and not again and not problem else None,
                    ))
                if rows:
                    columns = [pa.array(c) for c in zip(*rows)]
                    kinds = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.string(), pa.binary()]
                    yield pa.RecordBatch.from_arrays([c.cast(k) for c, k in zip(columns, kinds)], names)

    return files.mapInArrow(read, RECORD_COLUMNS)


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of the pages that ``write_archives`` stored."""
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d*)>", 1)
    whole = lambda c: F.when(number(c) != "", number(c).cast("long"))
    return read_archives(spark, path, payloads=False).filter("problem is null").select(
        whole("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", whole("refers_to").alias("refers_to")
    )
