"""Deduplicated WARC 1.1 archives: each payload is stored once, and duplicate captures become revisit records.

Only headers are grouped by payload digest, with partial aggregation before the shuffle, so the job
tolerates heavy skew, such as one payload making up a third of a crawl. Payloads are shuffled at most
once, on a per-capture key. Spark writes and commits the files, so task retries do not duplicate output.
"""

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tradeloom import files
from tradeloom.llm.corpus import read_corpus
from tradeloom.llm.tasks import BLOCK_BYTES
from tradeloom.operators.joins import lookup_join, union_by_name
from tradeloom.workspace import Scratch, checkpoint, generate_temp_path

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_MAX_CONCURRENT_RENAMES = 32
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    out_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    records_per_archive: int = 10_000,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``.warc.gz`` files in a new directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    ``page_id`` becomes the response record and the rest become revisits. Null IDs rank lowest, ties go
    to the greatest URL, and duplicate rows also become revisits. ``html`` may be string or binary of
    any length, and null is treated as empty. A null URL is written as ``about:blank``, and invalid URL
    characters are percent-encoded. Other columns are ignored. Empty input produces an empty archive.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = (
        pages.select(
            "page_id",
            "url",
            F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
        )
        .withColumns(
            {"digest": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")}
        )
        .withColumn(
            "capture", F.unhex(F.sha1(F.to_json(F.struct("page_id", "url", "digest"))))
        )
    )

    def serialise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [
                _compress_record(_serialise_record(row, warc_date))
                for row in batch.to_pylist()
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    with Scratch(pages.sparkSession) as scratch:
        headers = scratch.keep(
            captures.drop("payload").withColumn(
                "serial", F.monotonically_increasing_id()
            )
        )
        resolved = scratch.keep(_with_originals(headers, min_revisit_bytes))
        payloads = captures.select("capture", "payload").dropDuplicates(["capture"])
        responses = resolved.where(F.col("original").isNull()).join(payloads, "capture")
        records = union_by_name(
            [responses, resolved.where(F.col("original").isNotNull())]
        )
        lines = records.mapInArrow(serialise_batches, "line binary").select(
            F.col("line").cast("string")
        )
        lines.write.option("maxRecordsPerFile", records_per_archive).text(
            out_dir, compression="none", lineSep="\0"
        )
    _rename_part_files(pages.sparkSession, out_dir)


def _with_originals(headers: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the capture that each revisit refers to, or null for responses."""
    capture_ref = F.struct("page_id", "url", "serial", "capture")
    originals = (
        headers.where(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max(capture_ref).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
        .drop("copies")
    )
    is_revisit = F.col("original.serial") != F.col("serial")
    joined = lookup_join(headers, originals, ["digest"], "left")
    return joined.withColumn("original", F.when(is_revisit, F.col("original")))


def _serialise_record(header: dict, warc_date: str) -> bytes:
    original = header["original"]
    block = _HTTP_HEAD.format(header["size"]).encode() + (
        b"" if original else header["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(header, warc_date),
        "WARC-Date": warc_date,
        "WARC-Target-URI": _format_target_uri(header),
        "WARC-Page-ID": header["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(header['digest']).decode()}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original, warc_date)
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(original)
        fields["WARC-Refers-To-Date"] = warc_date
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def _make_record_id(header: dict, warc_date: str) -> str:
    name = f"{warc_date}/{header['serial']}/{header['capture'].hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_target_uri(header: dict) -> str:
    return quote(header["url"] or "about:blank", safe=string.punctuation)


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _compress_record(record: bytes) -> bytes:
    """Compress a record as its own gzip member, omitting the final zero byte that the writer's line separator restores.

    A gzip member ends with the most significant byte of its uncompressed size, which is zero below
    16 MiB. If that byte is nonzero, an empty member is appended to provide the trailing zero.
    """
    member = gzip.compress(record, 4, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _rename_part_files(spark: SparkSession, out_dir: str) -> None:
    """Rename the text writer's ``.txt`` part files to ``.warc.gz``. Renames are I/O-bound, so they run concurrently."""

    def rename(name: str) -> None:
        files.move(
            spark, f"{out_dir}/{name}", f"{out_dir}/{name.removesuffix('.txt')}.warc.gz"
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename, files.visible_names(spark, out_dir)))


def read_archives(
    spark: SparkSession, archive_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read response and unresolved revisit records from the ``.warc`` and ``.warc.gz`` files in a directory.

    For responses, ``payload_digest`` and ``payload_bytes`` are computed from the payload. Revisits
    carry only their declared digest. Each task holds one compressed file in memory, which must be
    under 2 GB, and decompresses it record by record. Corrupt files raise an error.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for content in (content for batch in batches for content in batch["content"]):
            for record in _iter_captures(content.as_py()):
                pending.append(record if with_payloads else record | {"payload": None})
                pending_bytes += 256 + record.get("payload_bytes", 0)
                if pending_bytes >= 8 * BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(pending, _RECORD_SCHEMA)
                    pending, pending_bytes = [], 0
        yield pa.RecordBatch.from_pylist(pending, _RECORD_SCHEMA)

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(archive_dir)
    )
    return archives.select("content").mapInArrow(
        parse_batches, from_arrow_schema(_RECORD_SCHEMA)
    )


def _iter_captures(archive: bytes) -> Iterator[dict]:
    for fields, block in _iter_records(archive):
        page_id = fields.get("warc-page-id", "")
        record = {
            "record_id": fields.get("warc-record-id"),
            "record_type": fields.get("warc-type"),
            "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
            "url": fields.get("warc-target-uri"),
        }
        if record["record_type"] == "response":
            is_http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(b"\r\n\r\n")[2] if is_http else block
            yield record | {
                "payload_digest": _sha1_base32(payload),
                "payload_bytes": len(payload),
                "payload": payload,
            }
        elif record["record_type"] == "revisit":
            yield record | {
                "payload_digest": fields.get("warc-payload-digest", "")
                .rpartition(":")[2]
                .upper()
                or None
            }


def _iter_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    for version in filter(bytes.strip, stream):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot start with {version[:40]!r}")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"WARC record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to responses on payload digest, using the largest ``page_id`` when several responses match.

    Each revisit gets the response's ``payload`` and ``payload_bytes``, and its ``page_id`` as
    ``refers_to``. These columns are null for unmatched revisits. ``records`` is scanned more than
    once, so checkpoint it first.
    """
    responses = records.where(F.col("record_type") == "response")
    revisits = records.where(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload"
    )
    original = F.max(
        F.struct(F.col("page_id").alias("refers_to"), "payload_bytes", "payload")
    ).alias("original")
    originals = (
        responses.groupBy("payload_digest")
        .agg(original)
        .select("payload_digest", "original.*")
    )
    return union_by_name(
        [responses, lookup_join(revisits, originals, ["payload_digest"], "left")]
    )


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated archives, read them back, and report how each page is stored."""
    archive_dir = out_dir or generate_temp_path(spark, "warc")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(
        checkpoint(read_archives(spark, archive_dir, with_payloads=False))
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVE_PAGES_SQL = """
WITH captures AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           row_number() OVER copies AS place, first(page_id) OVER copies AS original
    FROM pages
    WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)], ''
       ) AS payload_digest,
       if(place = 1, 'response', 'revisit') AS record_type,
       if(place = 1, NULL, original) AS refers_to
FROM captures
"""
