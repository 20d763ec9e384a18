"""Web archive with each payload stored once, under its SHA-256 digest.

An archive folder holds two Parquet tables: ``payloads``, every distinct payload with the first page that had it, and
``records``, the pages that repeat one. Together they make up the WARC records of all captures: a payload's first page is a
response, later ones revisit it. ``write_warc`` writes them as standard gzipped WARC files and ``read_warc`` reads such files
back. A payload that does not match its digest is reported, never returned as good.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetvitals.llm.text import record_batch

#: Shorter payloads are cheaper to repeat than to refer to.
LEAST_REVISIT_BYTES = 100
#: Bounds the size of a WARC file, which one task reads.
RECORDS_PER_FILE = 20_000
END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, intact boolean, header string, payload binary"


def write_archive(pages: DataFrame, folder: str) -> None:
    """Archive ``pages`` (page_id, url, html) in a new ``folder``; a missing html has an empty payload.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` bytes, the one with the smallest page_id is
    the response and the others revisit it, as do repeated rows of that page. Smaller ones are all responses.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    page = F.struct("page_id", "url").alias("page")
    pages = pages.select(page, payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = F.min("page").alias("first")
    pages.groupBy("digest").agg(F.any_value("payload").alias("payload"), first).write.parquet(os.path.join(folder, "payloads"))

    captures = pages.groupBy("digest", "page", F.octet_length("payload").cast("bigint").alias("bytes")).agg(F.count("*").cast("int").alias("n"))
    repeats = F.col("n") - F.when(F.col("page").eqNullSafe(F.col("first")), 1).otherwise(0)
    captures = captures.join(captures.groupBy("digest").agg(first), "digest").withColumn("n", F.explode(F.array_repeat(F.lit(1), repeats)))
    captures.select("digest", "page", "first", "bytes").write.parquet(os.path.join(folder, "records"))


def _record(page: str) -> Column:
    return F.concat(F.lit("<urn:page:"), F.col(f"{page}.page_id").cast("string"), F.lit(">"))


def _header(page: str, revisit: bool, date: str, length: Column) -> Column:
    """A WARC/1.1 record's header block, with the empty line that ends it. A line break in a URL is escaped."""
    url = F.coalesce(f"{page}.url", F.lit(""))
    fields = [
        F.lit("WARC/1.1"),
        F.lit(f"WARC-Type: {'revisit' if revisit else 'response'}"),
        F.concat(F.lit("WARC-Record-ID: "), _record(page)),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        *([F.concat(F.lit("WARC-Refers-To: "), _record("first")), F.lit(f"WARC-Profile: {PROFILE}")] if revisit else []),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    return F.concat(F.concat_ws(END, *fields), F.lit(END * 2))


def write_warc(spark: SparkSession, archive: str, folder: str, captured: datetime | None = None) -> None:
    """Write all records of an archive as gzipped WARC files in a new ``folder``, dated ``captured`` (default: now).

    A record ends with two line ends, which is the separator that Spark's text writer puts after
    each row. A revisit has no payload of its own. Payloads are written from where they lie, without a shuffle.
    """
    date = (captured or datetime.now(timezone.utc)).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = spark.read.parquet(os.path.join(archive, "payloads"))
    records = spark.read.parquet(os.path.join(archive, "records"))
    text, length = F.decode("payload", "UTF-8"), F.octet_length("payload")
    small = payloads.where(length < LEAST_REVISIT_BYTES).select("digest", "payload")
    repeated = records.where(F.col("bytes") < LEAST_REVISIT_BYTES).join(small, "digest")
    lines = [
        payloads.select(F.concat(_header("first", False, date, length), text)),
        repeated.select(F.concat(_header("page", False, date, length), text)),
        records.where(F.col("bytes") >= LEAST_REVISIT_BYTES).select(_header("page", True, date, F.lit(0))),
    ]
    writer = lines[0].union(lines[1]).union(lines[2]).write.option("maxRecordsPerFile", RECORDS_PER_FILE)
    writer.option("lineSep", END * 2).option("compression", "gzip").text(folder)


def warc_records(data: io.BufferedIOBase) -> Iterator[tuple[str, bytes]]:
    """Header block and content of each record of an open WARC file."""
    while version := data.readline():
        lines = [version]
        while (line := data.readline()).strip():
            lines.append(line)
        header = b"".join(lines).decode("utf-8", "replace")
        content = data.read(int(_field(header, "Content-Length")))
        data.read(len(END * 2))
        yield header, content


def _field(header: str, name: str, form: str = r"([^\r\n]*)") -> str | None:
    found = re.search(rf"^{name}: {form}", header, re.MULTILINE)
    return found and found[1]


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the WARC files in ``folder``: page_id, url, record_type, refers_to, payload_digest, payload_bytes (both of
    the full payload), intact (the stored payload has its digest), header and, unless left out, the payload.

    A revisit takes its payload's size, state and bytes from the response that it refers to.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()),
            ("payload_bytes", pa.int64()), ("intact", pa.bool_()), ("header", pa.string()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for file in batch.column(0):
                rows = []
                for header, content in warc_records(gzip.GzipFile(fileobj=io.BytesIO(file.as_py()))):
                    digest, kind = _field(header, "WARC-Payload-Digest", r"sha256:(\w+)"), _field(header, "WARC-Type")
                    refers = _field(header, "WARC-Refers-To", r"<urn:page:(-?\d+)>")
                    rows.append((
                        int(_field(header, "WARC-Record-ID", r"<urn:page:(-?\d+)>")), _field(header, "WARC-Target-URI"), kind, refers and int(refers),
                        digest, len(content), hashlib.sha256(content).hexdigest() == digest, header, content if with_payload else None,
                    ))
                    if len(rows) == 1000:
                        yield record_batch(schema, list(zip(*rows, strict=True)))
                        rows = []
                if rows:
                    yield record_batch(schema, list(zip(*rows, strict=True)))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    records = files.mapInArrow(read, _READ)
    stored = ["payload_bytes", "intact", *(["payload"] if with_payload else [])]
    responses = records.where("record_type = 'response'")
    full = responses.select(F.col("page_id").alias("refers_to"), "payload_digest", *stored).dropDuplicates(["refers_to", "payload_digest"])
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "intact", "payload").join(full, ["refers_to", "payload_digest"], "left")
    found = responses.unionByName(revisits, allowMissingColumns=True).withColumn("intact", F.coalesce("intact", F.lit(False)))
    return found if with_payload else found.drop("payload")
