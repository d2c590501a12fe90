"""Web archives: writing captures as WARC files and assembling them again.

Each capture is three records: the response (or a revisit, if its payload was already
stored for another capture), the request and the crawl's metadata. The latter two name
the first in ``WARC-Concurrent-To``. Reading joins the three through that identifier to
one nested row per capture.

Files are written by Spark's text writer, so they can lie in any store Spark reaches:
each record is a row, and the line end that Spark adds closes the record. Reading takes
whole files of bounded size and follows the records' Content-Length, so payloads may hold
anything, also text that looks like a record.

A null payload is empty. Of equal payloads of at least ``REVISIT_BYTES`` bytes, the one
of the greatest page id is the response that the others refer to. Rows that repeat a page
id give one capture each. An empty table gives no files with records and no captures.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirocco.session import saved

REVISIT_BYTES = 1000
# Captures in one file, which bounds the memory that reading it takes.
FILE_CAPTURES = 2000
END = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "headers string, payload binary, payload_length long, payload_digest string, digest_matches boolean"
)


def record_id(page_id: Column, kind: str) -> Column:
    """A URN that names the same record in every run."""
    h = F.md5(F.concat(F.lit(f"{kind} "), F.coalesce(page_id.cast("string"), F.lit("null"))).cast("binary"))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(headers: list[tuple[str, Column]], block: Column) -> Column:
    """A record's text without its last line end; headers that are null are left out."""
    length = F.octet_length(block).cast("string")
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in [*headers, ("Content-Length", length)]]
    return F.concat(F.concat_ws(END, F.lit("WARC/1.1"), *lines), F.lit(END * 2), block, F.lit(END))


def capture_records(pages: DataFrame, page_id: str = "page_id", url: str = "url", payload: str = "html",
                    date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """``value``: the text of every record of every page."""
    body = F.coalesce(F.col(payload), F.lit(""))
    known = pages.select(
        F.col(page_id).alias("page_id"), F.coalesce(F.col(url), F.lit("")).alias("url"), body.alias("body"),
        F.octet_length(body).alias("length"), F.sha1(body.cast("binary")).alias("digest"),
    )
    same = (
        known.filter(F.col("length") >= REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
        .filter("n > 1").select("digest", "first")
    )
    c = known.join(saved(same, "equal-payloads"), "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull())
    main = F.when(revisit, record_id(F.col("page_id"), "revisit")).otherwise(record_id(F.col("page_id"), "response"))
    # The target's URI without line ends, which would start another header.
    uri = F.regexp_replace("url", r"\s", "%20")
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("length").cast("string"), F.lit(END * 2)
    )
    shared = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", uri)]
    response = _record([
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")), ("WARC-Record-ID", main), *shared,
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        ("WARC-Refers-To", F.when(revisit, record_id(F.col("first"), "response"))),
        ("Content-Type", F.lit("application/http;msgtype=response")),
    ], F.when(revisit, http).otherwise(F.concat(http, F.col("body"))))
    request = _record([
        ("WARC-Type", F.lit("request")), ("WARC-Record-ID", record_id(F.col("page_id"), "request")), *shared,
        ("WARC-Concurrent-To", main), ("Content-Type", F.lit("application/http;msgtype=request")),
    ], F.concat(F.lit("GET "), uri, F.lit(f" HTTP/1.1{END * 2}")))
    metadata = _record([
        ("WARC-Type", F.lit("metadata")), ("WARC-Record-ID", record_id(F.col("page_id"), "metadata")), *shared,
        ("WARC-Concurrent-To", main), ("Content-Type", F.lit("application/warc-fields")),
    ], F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(END)))
    return c.select(F.explode(F.array(response, request, metadata)).alias("value"))


def write_captures(pages: DataFrame, path: str, **columns) -> None:
    """Write ``pages`` as gzip-compressed WARC files into the new folder ``path``."""
    writer = capture_records(pages, **columns).write.option("lineSep", END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", 3 * FILE_CAPTURES).text(path)


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of an uncompressed WARC file."""
    at = 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split(END)[1:])
        block = data[end + 4 : end + 4 + int(head["Content-Length"])]
        at = end + 8 + len(block)
        http, payload = "", block
        if head["Content-Type"].startswith("application/http"):
            top, _, payload = block.partition(b"\r\n\r\n")
            http = top.decode()
        length, digest = len(payload), head.get("WARC-Payload-Digest", "").removeprefix("sha1:") or None
        matches = None
        if head["WARC-Type"] == "response":
            matches = hashlib.sha1(payload).hexdigest() == digest
        elif head["WARC-Type"] == "revisit":
            length = int(http.rpartition("Content-Length: ")[2].split(END)[0])
        yield {
            "record_id": head["WARC-Record-ID"], "type": head["WARC-Type"], "concurrent_to": head.get("WARC-Concurrent-To"),
            "refers_to": head.get("WARC-Refers-To"), "target_uri": head.get("WARC-Target-URI"), "date": head.get("WARC-Date"),
            "headers": http, "payload": payload, "payload_length": length, "payload_digest": digest, "digest_matches": matches,
        }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(RECORDS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows, size = [], 0
                for record in parse_records(gzip.decompress(data.as_py())):
                    rows.append(record)
                    size += len(record["payload"])
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(run, RECORDS)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``response``, its ``request`` and its ``metadata``.

    A capture without one of the latter has null there. Records that repeat an
    identifier, as of a page written twice, count once as request and metadata.
    """
    whole = lambda name: F.struct(*(x for x in records.columns)).alias(name)
    main = records.filter("type in ('response', 'revisit')").select(F.col("record_id").alias("id"), whole("response"))

    def part(kind: str) -> DataFrame:
        mine = records.filter(F.col("type") == kind).select(F.col("concurrent_to").alias("id"), whole(kind))
        return mine.dropDuplicates(["id"])

    return main.join(part("request"), "id", "left").join(part("metadata"), "id", "left").drop("id")
