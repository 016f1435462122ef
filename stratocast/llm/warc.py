"""Web archive writer and salvage reader.

Pages are written as WARC 1.1 records; a page whose payload another page already holds
becomes a revisit record that refers to it. The reader checks every record. Where a check
fails it looks for the next valid compressed member or version line, goes on from there, and
reports the bytes in between, so that one broken record does not cost the rest of a file.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratocast.plans.workspace import materialize, work_path

# Payloads below this size are always stored, never referred to.
LEAST_SHARED_BYTES = 100
# Records per archive file for pages of up to so many bytes, so that a file can be read in one
# piece: it holds about 100 MB at most, or a single page.
FILE_RECORDS = {1 << 15: 3_000, 1 << 20: 100, 1 << 31: 1}
# Compressed bytes unpacked at a time.
CHUNK = 1 << 16
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
MEMBER = b"\x1f\x8b\x08"
READ_SCHEMA = ("kind string, page_id long, url string, record_type string, refers_to long, payload binary, "
               "payload_bytes long, payload_digest string, file string, start long, end long, reason string")


def write_archives(pages: DataFrame, path: str, fetched: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for every page into archive files under ``path``.

    A missing ``html`` is an empty payload; a missing address leaves out its header, and
    control characters in one are dropped. Of the pages with equal payloads of at least
    ``LEAST_SHARED_BYTES``, the one with the smallest id holds the payload; rows that repeat
    this id all hold it. The digests that pages share are stored first: while they are few, Spark
    sends them to the pages instead of shuffling every page's text."""
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col), r"\p{Cntrl}", "").alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256)).withColumn("bytes", F.octet_length("html"))
    shared = materialize(rows.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy("digest")
                         .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared")
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    line = lambda name, value: F.concat(F.lit(name + ": "), value, F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("bytes").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", _name(F.col("id"))), line("WARC-Date", F.lit(fetched)),
        F.coalesce(line("WARC-Target-URI", F.col("url")), F.lit("")),
        F.when(revisit, F.concat(line("WARC-Refers-To", _name(F.col("first"))),
                                 F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")))
        .otherwise(""),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        line("WARC-Block-Digest", F.concat(F.lit("sha256:"), F.sha2(block, 256))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block, F.lit("\r\n"))
    # The line separator is the second line end that closes each record.
    least = 0
    for most, records in FILE_RECORDS.items():
        (rows.where((F.col("bytes") >= least) & (F.col("bytes") < most)).select(record.alias("value"))
         .write.mode("append").option("lineSep", "\r\n").option("maxRecordsPerFile", records).text(path))
        least = most


def _name(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def parse_record(data: bytes, at: int) -> tuple[dict, int]:
    """The record at ``at`` and where it ends. Raises ``ValueError`` if any check fails: the
    version line, the headers, the length, the closing line ends or the block's digest."""
    if not VERSION.match(data, at):
        raise ValueError("no version line")
    headers_end = data.find(b"\r\n\r\n", at)
    if headers_end < 0:
        raise ValueError("headers do not end")
    lines = data[at:headers_end].decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no length")
    start, end = headers_end + 4, headers_end + 4 + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    block = data[start:end]
    if headers.get("warc-block-digest", "").removeprefix("sha256:") not in ("", hashlib.sha256(block).hexdigest()):
        raise ValueError("digest differs")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = re.search(rb"(?im)^content-length: *(\d+)", http)
    kind = headers.get("warc-type")
    digest = hashlib.sha256(payload).hexdigest() if kind == "response" else \
        headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
    return {"kind": "record", "page_id": _page(headers.get("warc-record-id")), "url": headers.get("warc-target-uri"),
            "record_type": kind, "refers_to": _page(headers.get("warc-refers-to")), "payload": payload,
            "payload_bytes": int(length[1]) if kind == "revisit" and length else len(payload),
            "payload_digest": digest, "start": at, "end": end + 4}, end + 4


def _member(data: bytes, at: int) -> tuple[dict, int]:
    """The record in the compressed member at ``at``, and where the member ends."""
    unpack = zlib.decompressobj(wbits=31)
    content, end = bytearray(), at
    try:
        while not unpack.eof and end < len(data):
            content += unpack.decompress(data[end:end + CHUNK])
            end = min(end + CHUNK, len(data))
    except zlib.error as error:
        raise ValueError(f"broken member: {error}") from None
    if not unpack.eof:
        raise ValueError("member is cut off")
    record, length = parse_record(bytes(content), 0)
    if length != len(content):
        raise ValueError("member holds more than one record")
    end -= len(unpack.unused_data)
    return record | {"start": at, "end": end}, end


def salvage(data: bytes) -> Iterator[dict]:
    """All valid records of an archive file, plain or compressed record by record, and a row
    of kind ``gap`` with the reason for every stretch of bytes that had to be skipped."""
    at, gap, reason = 0, None, None
    while at < len(data):
        try:
            record, end = _member(data, at) if data.startswith(MEMBER, at) else parse_record(data, at)
        except ValueError as error:
            if gap is None:
                gap, reason = at, str(error)
            version = VERSION.search(data, at + 1)
            after = [k for k in (data.find(MEMBER, at + 1), version.start() if version else -1) if k >= 0]
            at = min(after, default=len(data))
            continue
        if gap is not None:
            yield {"kind": "gap", "start": gap, "end": at, "reason": reason}
            gap = None
        yield record
        at = end
    if gap is not None:
        yield {"kind": "gap", "start": gap, "end": len(data), "reason": reason}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records (``kind`` is ``record``) and quarantined stretches (``gap``) of the archive
    files under ``path``, one row each, with their file and byte positions."""
    schema = spark.createDataFrame([], READ_SCHEMA).schema
    arrow = pa.schema([(f.name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
                        [f.dataType.simpleString()]) for f in schema])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                rows = [{"file": name.as_py()} | row for row in salvage(content.as_py())]
                for k in range(0, len(rows), 1000):
                    yield pa.RecordBatch.from_pylist(rows[k:k + 1000], arrow)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, schema)


def round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) in the shared work folder and read
    them back: the salvaged records, whose gaps are logged beside them as rows of their own."""
    spark = pages.sparkSession
    path = work_path(spark, "archives")
    write_archives(pages, path)
    return read_archives(spark, path)
