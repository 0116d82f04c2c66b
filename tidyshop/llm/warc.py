"""WARC archives in which repeated pages point to their first copy.

Only headers are compared: pages are grouped by the digest of their payload, and the smallest id
of each group becomes the response. All others are written as revisit records, which refer to it
and hold no payload. Archives are gzip files in WARC 1.1 form, written by Spark to any storage it
knows, and read back record by record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyshop.llm.common import stored

_URN = "urn:x-page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BREAK = "\r\n"
RECORDS = "id string, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, payload string"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a text or binary column in upper-case base32, as WARC headers give it."""
    digest = F.sha1(data.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), _HEX32, _BASE32)


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK)), F.lit(""))


def resolve_revisits(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", min_bytes: int = 0) -> DataFrame:
    """``id``, ``url``, ``payload``, ``digest`` and ``refers_to`` (null for responses) of each page.

    A null html is an empty payload. Payloads below ``min_bytes`` are never shared. Rows that repeat
    the smallest id of a group, and rows without an id, are responses.
    """
    page = pages.select(
        pages[key].alias("id"), pages[url].alias("url"), F.coalesce(pages[html], F.lit("")).alias("payload")
    ).withColumn("digest", base32_sha1(F.col("payload")))
    headers = page.where(F.octet_length("payload") >= min_bytes).select("id", "digest")
    groups = headers.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    repeated = stored(groups.where("n > 1 AND first IS NOT NULL").select("digest", "first"))
    return page.join(repeated, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("id") > F.col("first"), F.col("first")).alias("refers_to")
    )


def write_archives(resolved: DataFrame, path: str) -> None:
    """Writes one record for each row of :func:`resolve_revisits` to gzip archives in ``path``."""
    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("payload")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}Content-Length: "), size, F.lit(_BREAK * 2)
    )
    urn = lambda c: F.concat(F.lit(f"<{_URN}"), c.cast("string"), F.lit(">"))
    record = F.concat(
        F.lit(f"WARC/1.1{_BREAK}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.lit(_BREAK),
        _header("WARC-Record-ID", urn(F.coalesce(F.col("id").cast("string"), F.lit("")))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", urn(F.col("refers_to"))),
        F.when(revisit, f"WARC-Profile: {_PROFILE}{_BREAK}").otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{_BREAK}Content-Length: "),
        F.octet_length("http") + F.when(revisit, 0).otherwise(size),
        F.lit(_BREAK * 2),
        F.col("http"),
        F.when(revisit, "").otherwise(F.col("payload")),
        F.lit(_BREAK),
    )
    resolved.withColumn("http", http).select(record.alias("value")).write.text(path, compression="gzip", lineSep=_BREAK)


def parse_archive(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """WARC headers, full payload length and payload of each record of an uncompressed stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        http, _, payload = block.partition(b"\r\n\r\n")
        yield headers, int(re.search(rb"(?i)\r\ncontent-length: *([0-9]+)", http)[1]), payload


def _read(with_payload: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for headers, length, payload in parse_archive(gzip.open(pa.BufferReader(content.as_buffer()))):
                    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
                    if kind == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
                    ids = [headers.get(h, "").strip("<>").removeprefix(_URN) or None for h in ("warc-record-id", "warc-refers-to")]
                    text = payload.decode() if with_payload and kind == "response" else None
                    rows.append((ids[0], headers.get("warc-target-uri"), length, digest, kind, ids[1], text))
                    size += len(text or "")
                    if size > 8 << 20 or len(rows) == 10_000:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return run


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.string()]
    names = [field.split()[0] for field in RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives in ``path``; the payload of a revisit is null, its length is not.

    The payload of every response is checked against its digest.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_read(with_payload), RECORDS)
