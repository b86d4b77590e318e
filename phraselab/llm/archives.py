"""Web archives: writing pages as WARC records and assembling captures again.

Each page becomes a request, a response and a metadata record.  A payload that
an earlier page already holds is written as a revisit, which refers to that
page's response and repeats only its headers.  Reading parses the archives
record by record and joins what belongs to one transaction through the
concurrent-to identifiers into one nested row per capture.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phraselab.llm.tables import saved, text_or_empty

LEAST_REVISIT_BYTES = 100
PAGES_PER_FILE = 10_000
RECORD_END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(*parts: Column) -> Column:
    """A name-based UUID of the given values."""
    digest = F.md5(F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("none")) for p in parts]))
    cuts = [F.substring(digest, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *cuts), F.lit(">"))


def _record(kind: Column | str, headers: list[tuple[str, Column | str]], block: Column) -> Column:
    """A WARC record as text; headers whose value is null are left out."""
    headers = [("WARC-Type", kind), *headers, ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.concat(F.lit(f"{name}: "), v if isinstance(v, Column) else F.lit(v)) for name, v in headers]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit("\r\n\r\n"), block)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write every row of ``pages`` as three records, in gzipped archives under ``path``.

    Of rows with equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes, that
    with the smallest page id is the response and the others revisit it.  A null
    payload is written as empty, a null address is left out, and white space in
    an address is escaped.  Other columns are ignored.
    """
    pages = pages.select(
        F.col(page_id).alias("page_id"),
        F.regexp_replace(url, r"[\x00-\x20\x7f]", "%20").alias("url"),
        text_or_empty(html).alias("html"),
    )
    digest = F.sha2(F.col("html").cast("binary"), 256)
    originals = (
        pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
        .groupBy(digest.alias("payload"))
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 AND original IS NOT NULL")
    )
    pages = pages.withColumn("payload", digest).join(originals, "payload", "left")
    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    capture = _record_id(F.col("page_id"), F.col("payload"))
    address = ("WARC-Target-URI", F.col("url"))
    date = ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    http_head = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"),
        F.lit("\r\n\r\n"),
    )
    host = F.coalesce(F.regexp_extract("url", r"//([^/?#]+)", 1), F.lit(""))
    target = F.coalesce(F.regexp_replace("url", r"^[A-Za-z]+://[^/?#]*", ""), F.lit(""))
    target = F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target))
    request = _record(
        "request",
        [("WARC-Record-ID", _record_id(F.lit("request"), F.col("page_id"), F.col("payload"))), date, address,
         ("WARC-Concurrent-To", capture), ("Content-Type", "application/http;msgtype=request")],
        F.concat(F.lit("GET "), target, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")),
    )
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        [("WARC-Record-ID", capture), date, address,
         ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload")),
         ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
         ("WARC-Refers-To", F.when(revisit, _record_id(F.col("original"), F.col("payload")))),
         ("Content-Type", "application/http;msgtype=response")],
        F.when(revisit, http_head).otherwise(F.concat(http_head, "html")),
    )
    metadata = _record(
        "metadata",
        [("WARC-Record-ID", _record_id(F.lit("metadata"), F.col("page_id"), F.col("payload"))), date, address,
         ("WARC-Concurrent-To", capture), ("Content-Type", "application/warc-fields")],
        F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n")),
    )
    records = F.concat_ws(RECORD_END, request, response, metadata)
    (
        pages.select(records.alias("value"))
        .write.option("maxRecordsPerFile", PAGES_PER_FILE)
        .text(path, compression="gzip", lineSep=RECORD_END)
    )


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of every record of a gzipped archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {version[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "concurrent_to": "warc-concurrent-to",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
    "digest": "warc-payload-digest",
}
FIELDS = [(name, pa.string()) for name in [*HEADERS, "http_head"]] + [("payload", pa.binary())]
BATCH_BYTES = 16_000_000


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives; HTTP headers are split from the payload."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for content in batch.column(0):
                for headers, block in parse_archive(content.as_py()):
                    head = ""
                    if headers.get("content-type", "").startswith("application/http"):
                        start, _, block = block.partition(b"\r\n\r\n")
                        head = start.decode("latin-1")
                    rows.append((*map(headers.get, HEADERS.values()), head, block))
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)

    schema = ", ".join(f"{name} {'binary' if kind == pa.binary() else 'string'}" for name, kind in FIELDS)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, (_, t) in zip(zip(*rows), FIELDS)], names=[n for n, _ in FIELDS]
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: its response or revisit, its requests and metadata.

    Columns: ``record_id``; ``response`` (type, address, digest, what it refers to,
    HTTP headers, payload); ``requests`` and ``metadata``, arrays of the records
    that name the capture as concurrent.  A request or metadata record whose
    capture is missing still gives a row, with a null ``response``.
    """
    captured = F.col("record_type").isin("response", "revisit")
    responses = records.where(captured).select(
        "record_id",
        F.struct("record_type", "url", "digest", "refers_to", "http_head", "payload").alias("response"),
    )

    def of_type(kind: str) -> Column:
        row = F.struct("record_id", "url", "http_head", "payload")
        return F.collect_list(F.when(F.col("record_type") == kind, row))

    around = (
        records.where(~captured & F.col("concurrent_to").isNotNull())
        .groupBy(F.col("concurrent_to").alias("record_id"))
        .agg(of_type("request").alias("requests"), of_type("metadata").alias("metadata"))
    )
    return responses.join(around, "record_id", "full")


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """The captures of the archives under ``path`` (see ``assemble_captures``)."""
    return assemble_captures(read_records(spark, path))


def capture_summary(captures: DataFrame) -> DataFrame:
    """Page id, payload size, digest and type of each capture of ``write_archives``.

    Sizes and digests of responses are taken from the payload as read; a revisit
    has those of the payload it stands for in its headers.
    """
    response = F.col("response")
    revisit = response["record_type"] == "revisit"
    declared = F.regexp_extract(response["http_head"], r"(?i)content-length: *(\d+)", 1).try_cast("long")
    page = F.regexp_extract(F.col("metadata")[0]["payload"].cast("string"), r"page-id: *(-?\d+)", 1)
    return captures.where(response.isNotNull()).select(
        "record_id",
        page.try_cast("long").alias("page_id"),
        F.when(revisit, declared).otherwise(F.octet_length(response["payload"])).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace(response["digest"], "^sha256:", ""))
        .otherwise(F.sha2(response["payload"], 256))
        .alias("payload_digest"),
        response["record_type"].alias("record_type"),
        response["refers_to"].alias("refers_to_record"),
        response["url"].alias("url"),
    )


def list_captures(captures: DataFrame) -> DataFrame:
    """``capture_summary`` with the page id of the response a revisit refers to (``refers_to``)."""
    summary = saved(capture_summary(captures), "captures")
    originals = (
        summary.where("record_type = 'response'")
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.min("page_id").alias("refers_to"))
    )
    # Only what refers to a response looks for one; the rest would share a single null key.
    refers = F.col("refers_to_record").isNotNull()
    found = summary.where(refers).join(originals, "refers_to_record", "left")
    plain = summary.where(~refers).withColumn("refers_to", F.lit(None).cast("long"))
    return found.unionByName(plain).select(
        "page_id", F.col("payload_bytes").cast("long").alias("payload_bytes"), "payload_digest", "record_type", "refers_to", "url"
    )
