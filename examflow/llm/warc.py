"""WARC archives in which equal payloads are stored once.

Of records with equal payloads the first is written as a response; the others
become revisit records that point to it.  Archives are written by Spark's text
writer, whose line separator is the end of a WARC record, so they go to any file
system that Spark can write to and a lost task leaves no half archive.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
ID_PREFIX = "urn:page:"

_RADIX_32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

# Payload bytes that a reader gathers before it hands rows on.
_BATCH_BYTES = 4 << 20
_RECORDS = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("target_uri", pa.string()),
        ("date", pa.string()),
        ("refers_to", pa.string()),
        ("payload_digest", pa.string()),
        ("payload_length", pa.int64()),
        ("payload", pa.binary()),
    ]
)
RECORD_SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_length long, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, as WARC headers write it."""
    digest = F.sha1(payload)
    # Ten hex digits are eight base32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), _RADIX_32, _BASE_32)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """page_id, url, html, payload_digest, payload_length and, for revisits, refers_to.

    Only headers are shuffled by digest; the smallest page_id of equal payloads
    of at least `min_bytes` keeps its payload.  A null html is an empty payload.
    Every row gives one row: of a repeated page_id, each keeps its payload unless
    a smaller one has it, as do rows without a page_id.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    full = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("html"), base32_sha1(payload).alias("payload_digest"), F.octet_length(payload).cast("long").alias("payload_length")
    )
    headers = full.select("page_id", "payload_digest", "payload_length").filter(F.col("payload_length") >= min_bytes)
    equal = ["payload_digest", "payload_length"]
    originals = headers.groupBy(*equal).agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies")).filter("copies > 1")
    revisits = headers.join(originals, equal).filter("page_id > refers_to").select("page_id", *equal, "refers_to").distinct()
    return full.join(revisits, ["page_id", *equal], "left")


def _header(name: str, value: Column) -> Column:
    """One header line, left out for a null value; line breaks and controls in it become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1f\x7f]", " "), F.lit("\r\n")), F.lit(""))


def _uri(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{ID_PREFIX}"), page_id.cast("string"), F.lit(">"))


def page_id(uri: Column) -> Column:
    """The page_id in a record's id; null for a page without one."""
    return F.substring(uri, len(ID_PREFIX) + 1, 20).try_cast("long")


def records(resolved: DataFrame, date: Column) -> DataFrame:
    """The WARC records of resolved pages, without their ends, in a column `record`."""
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), _header("Content-Length", F.col("payload_length")), F.lit("\r\n")
    )
    block = F.concat(http, F.when(revisit, F.lit("")).otherwise(F.col("html")))
    stamp = F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    profile = F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        _header("WARC-Record-ID", _uri(F.coalesce(F.col("page_id").cast("string"), F.lit("")))),
        _header("WARC-Date", stamp),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("WARC-Refers-To", _uri(F.col("refers_to"))),
        _header("WARC-Profile", profile),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block)),
        F.lit("\r\n"),
    )
    return resolved.select(F.concat(header, block).alias("record"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: Column | None = None) -> None:
    """Write gzip-compressed archives of all pages to a new folder `path`."""
    out = records(resolve_revisits(pages, min_bytes), F.current_timestamp() if date is None else date)
    out.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)


def _parse(archive: io.BufferedIOBase) -> Iterator[dict]:
    """The records of one archive, split by their lengths and never by what payloads hold."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        header = _fields(archive)
        block = io.BytesIO(archive.read(int(header["content-length"])))
        http = {}
        if header.get("content-type", "").startswith("application/http"):
            block.readline()
            http = _fields(block)
        payload = block.read()
        revisit = header["warc-type"] == "revisit"
        yield {
            "record_id": header["warc-record-id"].strip("<>"),
            "record_type": header["warc-type"],
            "target_uri": header.get("warc-target-uri"),
            "date": header.get("warc-date"),
            "refers_to": header.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": header.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload_length": int(http["content-length"]) if revisit and "content-length" in http else len(payload),
            "payload": None if revisit else payload,
        }


def _fields(lines: io.BufferedIOBase) -> dict[str, str]:
    fields = {}
    while (line := lines.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch.column(0):
            raw = io.BytesIO(memoryview(content.as_buffer()))
            archive = gzip.open(raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
            rows, held = [], 0
            for record in _parse(archive):
                rows.append(record)
                held += record["payload_length"] if record["payload"] else 0
                if held > _BATCH_BYTES or len(rows) >= 4096:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder, plain or gzip-compressed; revisits have no payload.

    An archive file is read whole by one task and must stay below 2 GB.
    """
    files = spark.read.format("binaryFile").load(path)
    return files.select("content").mapInArrow(_read, RECORD_SCHEMA)
