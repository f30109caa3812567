"""Web archives: pages written as WARC records and read back, long ones in segments.

A page becomes a response record whose HTTP body uses chunked transfer framing. A block
longer than a segment continues in further records, which name the first one as their
origin. Pages with the payload of another become revisit records that only refer to it.

Archives are written by Spark's text writer with the record separator as line end, so any
file system will do, and read with its binary file reader. Reading trusts lengths, not
separators. Continuations are grouped by origin, ordered by segment number and checked
against the total length before the chunks are decoded.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
RECORD_TYPES = "record_id string, kind string, page_id long, url string, digest string, refers_to long"
SEGMENT = f"{RECORD_TYPES}, origin string, number long, total long, block binary"


def _fields(*pairs: tuple[str, Column]) -> Column:
    """Header lines; a null value leaves its line out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)) for name, value in pairs]
    return F.concat_ws("", *lines)


def page_records(pages: DataFrame, least: int = 1000) -> DataFrame:
    """``pages`` as payloads: ``page_id, url, payload, digest, original``; ``original`` is null but for revisits.

    Of equal payloads of ``least`` bytes or more, the largest ``page_id`` is the original and the
    others revisit it. Rows that repeat its id are originals too. A null html is an empty payload.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    large = F.octet_length("payload") >= least
    content = F.when(large, F.sha2(F.col("payload").cast("binary"), 256))
    groups = (
        rows.select("page_id", content.alias("content"))
        .where("content IS NOT NULL")
        .groupBy("content")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    return (
        rows.withColumn("content", content)
        .join(groups, "content", "left")
        .withColumn("original", F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))
        .drop("content")
    )


def record_name(page_id: Column) -> Column:
    """A page's record identifier; the same in every run."""
    h = F.md5(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit(""))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(h, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def write_archives(records: DataFrame, path: str, date: str, segment: int = 1 << 16, records_per_file: int = 2000) -> None:
    """Writes what ``page_records`` returns as gzip-compressed WARC files into the new folder ``path``."""
    revisit = F.col("original").isNotNull()
    size = F.octet_length("payload")
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"
    body = F.concat(
        F.lit(head + "Transfer-Encoding: chunked\r\n\r\n"),
        F.when(size > 0, F.concat(F.lower(F.hex(size)), F.lit(END), "payload", F.lit(END))).otherwise(""),
        F.lit("0\r\n\r\n"),
    )
    block = F.when(revisit, F.lit(head + END)).otherwise(body).cast("binary")
    # Unrelated pages may share an id or have none; the row number keeps their segments apart.
    name = F.concat(F.lit("<urn:warc-row:"), F.monotonically_increasing_id(), F.lit(">"))
    segments = (
        records.select("page_id", F.regexp_replace("url", r"[\r\n]+", " ").alias("url"), "digest", "original", block.alias("block"), name.alias("row"))
        .withColumn("total", F.octet_length("block"))
        .withColumn("number", F.explode(F.sequence(F.lit(1), F.greatest(F.ceil(F.col("total") / segment), F.lit(1)).cast("int"))))
        .withColumn("part", F.substring("block", (F.col("number") - 1) * segment + 1, F.lit(segment)))
    )
    first, many = F.col("number") == 1, F.col("total") > segment
    last = many & (F.col("number") * segment >= F.col("total"))
    header = _fields(
        ("WARC-Type", F.when(~first, "continuation").when(F.col("original").isNotNull(), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.regexp_replace("row", ">", ":"), F.col("number"), F.lit(">"))),
        ("WARC-Date", F.lit(date)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        ("WARC-Profile", F.when(F.col("original").isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(F.col("original").isNotNull(), record_name(F.col("original")))),
        ("WARC-Concurrent-To", F.when(first, record_name(F.col("page_id")))),
        ("WARC-Segment-Number", F.when(many, F.col("number"))),
        ("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.regexp_replace("row", ">", ":"), F.lit("1>")))),
        ("WARC-Segment-Total-Length", F.when(last, F.col("total"))),
        ("Page-ID", F.when(first, F.col("page_id"))),
        ("Refers-To-Page-ID", F.when(first, F.col("original"))),
        ("Content-Type", F.when(first, "application/http;msgtype=response")),
        ("Content-Length", F.octet_length("part")),
    )
    text = F.concat(F.lit("WARC/1.1\r\n").cast("binary"), header.cast("binary"), F.lit(END).cast("binary"), F.col("part"))
    segments.select(text.cast("string")).write.options(
        lineSep=END * 2, compression="gzip", maxRecordsPerFile=records_per_file
    ).text(path)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an uncompressed archive."""
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        stop = data.index(b"\r\n\r\n", at)
        lines = data[at:stop].decode("utf-8", "replace").split(END)[1:]
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = stop + 4 + int(fields["content-length"])
        yield fields, data[stop + 4 : at]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SEGMENT.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    types = [kinds[c.split()[1]] for c in SEGMENT.split(", ")]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    def number(value: str | None) -> int | None:
        return None if value is None else int(value)

    for files in batches:
        for content in files.column("content"):
            data = content.as_buffer().to_pybytes()
            rows, size = [], 0
            for f, block in parse_records(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                record = f["warc-record-id"]
                rows.append(
                    (
                        record,
                        f["warc-type"],
                        number(f.get("page-id")),
                        f.get("warc-target-uri"),
                        f.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                        number(f.get("refers-to-page-id")),
                        f.get("warc-segment-origin-id", record),
                        number(f.get("warc-segment-number")),
                        number(f.get("warc-segment-total-length")),
                        block,
                    )
                )
                size += len(block)
                if size > 1 << 22:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


def payload_of(block: bytes) -> bytes:
    """The body of an HTTP response, its chunked transfer framing removed."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        stop = body.index(b"\r\n", at)
        size = int(body[at:stop].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[stop + 2 : stop + 2 + size])
        at = stop + 4 + size


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [payload_of(block.as_py()) for block in batch.column("block")]
        digests = [hashlib.sha1(p).hexdigest() for p in found]
        columns = [batch.column(c.split()[0]) for c in RECORD_TYPES.split(", ")]
        columns += [pa.array(found, pa.binary()), pa.array(digests, pa.string())]
        yield pa.record_batch(columns, [c.split()[0] for c in RECORD_TYPES.split(", ")] + ["payload", "found_digest"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``: ``record_id, kind, page_id, url, digest, refers_to, payload, found_digest``.

    Segmented records come back whole; one whose segments are missing or don't add up to the
    stated total fails the read. ``found_digest`` is the SHA-1 of the decoded payload.
    """
    records = spark.read.format("binaryFile").load(path).select("content").mapInArrow(_segments, SEGMENT)
    whole = records.where("number IS NULL").drop("origin", "number", "total")
    ordered = F.sort_array(F.collect_list(F.struct("number", "block", "total", "kind", "page_id", "url", "digest", "refers_to")))
    parts = records.where("number IS NOT NULL").groupBy("origin").agg(ordered.alias("parts"))
    last = F.element_at("parts", -1)
    block = F.aggregate("parts", F.lit(b"").cast("binary"), lambda a, p: F.concat(a, p["block"]))
    right = (last["number"] == F.size("parts")) & (last["total"] == F.octet_length("block"))
    joined = (
        parts.withColumn("block", block)
        .withColumn("block", F.when(F.coalesce(right, F.lit(False)), F.col("block")).otherwise(F.raise_error(F.concat(F.lit("segments missing of "), "origin"))))
        .select(F.col("origin").alias("record_id"), *[F.get("parts", F.lit(0))[c].alias(c) for c in ("kind", "page_id", "url", "digest", "refers_to")], "block")
    )
    return whole.select(joined.columns).unionAll(joined).mapInArrow(_payloads, f"{RECORD_TYPES}, payload binary, found_digest string")
