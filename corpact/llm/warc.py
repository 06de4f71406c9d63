"""Deduplicated web archives: equal payloads are stored once, later copies as revisits.

Only headers travel to find equal payloads: they are grouped by payload digest,
and each copy is joined to the record that keeps the payload.  The archives are
gzipped WARC 1.1 files, read back by the lengths that their headers state.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CRLF = "\r\n"
RECORD_END = CRLF * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5_000
ARCHIVE_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "url string, refers_to_url string, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: each five hex digits give four base32 digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Join each header to the response that keeps its payload.

    ``headers`` has page_id, url, payload_bytes and payload_digest.  Of equal
    payloads of at least ``min_bytes`` the largest page_id keeps the payload;
    the others get ``refers_to`` and ``refers_to_url``.  All else keep theirs.
    """
    keepers = (
        headers.filter(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest")
        .agg(F.max(F.struct("page_id", "url")).alias("keeper"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .select("payload_digest", "keeper")
    )
    copy = (F.col("payload_bytes") >= min_bytes) & (F.col("page_id") < F.col("keeper.page_id"))
    return headers.join(keepers, "payload_digest", "left").select(
        *headers.columns,
        F.when(copy, F.col("keeper.page_id")).alias("refers_to"),
        F.when(copy, F.col("keeper.url")).alias("refers_to_url"),
    )


def _one_line(value: Column) -> Column:
    return F.regexp_replace(value, "[\\x00-\\x1F]+", "%20")


def warc_records(pages: DataFrame, min_bytes: int, date: str) -> DataFrame:
    """One WARC record per page, as text without the closing blank lines."""
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"))
    headers = pages.select(
        "page_id", "url", F.octet_length("html").cast("long").alias("payload_bytes"), base32_sha1(F.col("html")).alias("payload_digest")
    )
    resolved = resolve_revisits(headers, min_bytes).drop("url")
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit(RECORD_END),
    )
    uri = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))
    length = F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", uri(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}{CRLF}"),
        F.coalesce(field("WARC-Target-URI", _one_line(F.col("url"))), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(
            revisit,
            F.concat(
                F.lit(f"WARC-Profile: {REVISIT_PROFILE}{CRLF}"),
                field("WARC-Refers-To", uri(F.col("refers_to"))),
                F.coalesce(field("WARC-Refers-To-Target-URI", _one_line(F.col("refers_to_url"))), F.lit("")),
            ),
        ).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        field("Content-Length", length.cast("string")),
        F.lit(CRLF),
        http,
        F.when(revisit, "").otherwise(F.col("html")),
    )
    return pages.join(resolved, "page_id").select(record.alias("value"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (page_id unique, url, html) as gzipped WARC files under ``folder``, which must not exist.

    A null html is an empty payload and a null url leaves out the target URI.
    Spark's writer commits whole files only, so a lost executor leaves none behind.
    """
    records = warc_records(pages, min_bytes, date)
    records.write.options(lineSep=RECORD_END, maxRecordsPerFile=RECORDS_PER_FILE, compression="gzip").text(folder)


def _fields(block: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in block.decode().split(CRLF)[1:])


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Record fields, HTTP fields and payload of each record of an archive, found by the stated lengths."""
    at, blank = 0, RECORD_END.encode()
    while at < len(data):
        start = data.index(blank, at) + 4
        fields = _fields(data[at : start - 4])
        stop = start + int(fields["Content-Length"])
        body = data.index(blank, start, stop) + 4
        yield fields, _fields(data[start : body - 4]), data[body:stop]
        at = stop + 4


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the records back: one row each, with the payload it holds unless ``payloads`` is false.

    ``payload_bytes`` of a revisit is the length of the payload that it stands for.
    """
    schema = ARCHIVE_SCHEMA if payloads else ARCHIVE_SCHEMA.rpartition(",")[0]
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    arrow = pa.schema([(n, kinds[kind]) for n, kind in map(str.split, schema.split(", "))])
    page = lambda uri: int(uri.removeprefix("<urn:page:").rstrip(">")) if uri else None

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, http, payload in parse_archive(gzip.decompress(content.as_py())):
                    row = {
                        "page_id": page(fields["WARC-Record-ID"]),
                        "payload_bytes": int(http["Content-Length"]),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
                        "record_type": fields["WARC-Type"],
                        "refers_to": page(fields.get("WARC-Refers-To")),
                        "url": fields.get("WARC-Target-URI"),
                        "refers_to_url": fields.get("WARC-Refers-To-Target-URI"),
                    }
                    rows.append(row | {"payload": payload} if payloads else row)
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select("content").mapInArrow(records, schema)
