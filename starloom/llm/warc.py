"""Read and write pages as dictionary-compressed WARC archives.

Each task splits its records into archives of bounded size, trains a Zstandard dictionary on each
archive's records, and compresses them individually. Archives are written with Spark's file writer,
so any file system is supported and task retries do not create duplicates.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2, struct, unhex

from starloom.files import HadoopFileSystem
from starloom.llm.arrays import SLICE_BYTES, split_batches
from starloom.llm.documents import null_to_empty
from starloom.llm.warc_format import (
    EMPTY_FRAME,
    serialize_archive,
    iter_archive_records,
    sha1_base32,
    parse_record,
    serialize_record,
)
from starloom.operators.joins import lookup
from starloom.scratch import materialize

# An archive is closed when its records reach this size before compression.
ARCHIVE_BYTES = 32 << 20

SUFFIX = ".warc.zst"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_RECORD_SCHEMA = (
    "file string, offset bigint, length bigint, record_id string, record_type string, "
    "page_id bigint, url string, date string, refers_to_record string, "
    "payload_digest string, payload binary"
)
_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
_RECORD_ARROW_SCHEMA = pa.schema(
    (name, _ARROW_TYPES[type_name])
    for name, type_name in map(str.split, _RECORD_SCHEMA.split(", "))
)


def write_warc(
    pages: DataFrame,
    folder: str,
    archived_at: datetime,
    *,
    least_revisit_bytes: int = 0,
    archive_size: int = ARCHIVE_BYTES,
    level: int = 5,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` into a new ``folder``.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated: the largest ``page_id``
    is stored as a response, and the others as revisits of it. Null HTML becomes an empty payload.
    A null URL becomes "about:blank", and characters invalid in a header are percent-encoded. A row
    with a null id is always a response. Duplicate rows produce duplicate records. Other columns
    are ignored.
    """
    normalized = pages.select(
        col("page_id").cast("bigint"), "url", null_to_empty("html")
    )
    date = archived_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    build = partial(_build_archives, date=date, archive_size=archive_size, level=level)
    archives = _resolve_revisit_originals(normalized, least_revisit_bytes).mapInArrow(
        build, "archive binary"
    )
    # The text writer preserves raw bytes. Its line separator is set to a frame that readers skip.
    writer = archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(folder, compression="none", lineSep=EMPTY_FRAME.decode())

    fs = HadoopFileSystem(pages.sparkSession)
    for name in fs.names(f"{folder}/part-*.txt"):
        if not fs.rename(
            f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}{SUFFIX}"
        ):
            raise OSError(f"{folder}/{name} could not be given its final name")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record, including the ``file``, ``offset`` and ``length`` that locate it.

    Payloads are verified against their digests, and a corrupt archive fails the job. A revisit has
    a null ``payload``.
    """
    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    return archives.select("path", "content").mapInArrow(_read_archives, _RECORD_SCHEMA)


def build_capture_index(records: DataFrame) -> DataFrame:
    """Replace each payload with its size, ``payload_bytes``. Revisits get the original's size.

    ``refers_to`` is the page id of the response that a revisit references.
    """
    size = F.length("payload").cast("bigint")
    captures = materialize(
        records.withColumn("payload_bytes", size).drop("payload"), "captures"
    )
    responses = captures.where("refers_to_record IS NULL")
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "payload_bytes"
    )
    revisits = captures.where("refers_to_record IS NOT NULL").drop("payload_bytes")
    resolved = lookup(revisits, originals.distinct(), "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _resolve_revisit_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Attach the ``original`` to each revisit row. Aggregates only digests, never page content."""
    keyed = pages.withColumn("content", unhex(sha2("html", 256)))
    eligible = keyed.where(
        col("page_id").isNotNull() & (octet_length("html") >= min_bytes)
    )
    digests = materialize(eligible.drop("html"), "payloads")
    originals = digests.groupBy("content").agg(
        F.max(struct("page_id", "url")).alias("original"),
        F.min("page_id").alias("lowest"),
    )
    duplicated = originals.where("lowest < original.page_id").drop("lowest")
    revisits = lookup(digests, duplicated, "content").where(
        "page_id < original.page_id"
    )
    revisits = materialize(revisits.drop("url").distinct(), "revisits")
    with_originals = lookup(
        keyed, revisits, ["page_id", "content"], "left", keys_from=digests
    )
    return with_originals.drop("content")


def _build_archives(
    batches: Iterator[pa.RecordBatch], date: str, archive_size: int, level: int
) -> Iterator[pa.RecordBatch]:
    records, size = [], 0
    for page in (
        page for batch in split_batches(batches, "html") for page in batch.to_pylist()
    ):
        records.append(_page_to_record(page, date))
        size += len(records[-1])
        if size >= archive_size:
            yield pa.record_batch({"archive": [serialize_archive(records, level)]})
            records, size = [], 0
    if records:
        yield pa.record_batch({"archive": [serialize_archive(records, level)]})


def _page_to_record(page: dict, date: str) -> bytes:
    payload = page["html"].encode()
    original = page["original"]
    digest = sha1_base32(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)

    def build_target_uri(row: dict) -> str:
        return quote(row["url"] or "about:blank", safe=string.punctuation)

    def build_record_id(row: dict) -> str:
        name = f"{row['page_id']} {date} {digest} {build_target_uri(row)}"
        return f"<{uuid5(NAMESPACE_URL, name).urn}>"

    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if not original:
        return serialize_record(fields, http_header + payload)
    fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Refers-To"] = build_record_id(original)
    fields["WARC-Refers-To-Target-URI"] = build_target_uri(original)
    fields["WARC-Refers-To-Date"] = date
    return serialize_record(fields, http_header)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for path, content in (file for batch in batches for file in zip(*batch.columns)):
        for offset, length, record in iter_archive_records(
            memoryview(content.as_buffer())
        ):
            rows.append(
                {"file": path.as_py(), "offset": offset, "length": length}
                | _record_to_row(record)
            )
            size += len(record)
            if size >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)
                rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_ARROW_SCHEMA)


def _record_to_row(record: bytes) -> dict:
    fields, payload = parse_record(record)
    algorithm, _, declared_digest = fields.get("warc-payload-digest", "").partition(":")
    is_revisit = fields["warc-type"] == "revisit"
    digest = declared_digest if is_revisit else sha1_base32(payload)
    if algorithm == "sha1" and digest != declared_digest:
        raise ValueError(
            f"The payload of {fields['warc-record-id']} does not match its digest"
        )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(fields["page-id"]) if "page-id" in fields else None,
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "refers_to_record": fields.get("warc-refers-to") if is_revisit else None,
        "payload_digest": digest,
        "payload": None if is_revisit else payload,
    }
