"""Write WARC archives with payload deduplication, and read them with per-record integrity checks.

An archive is a ``.warc.gz`` file. Files are processed in parallel, and each file is written or read sequentially.
"""

import io
import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import BinaryIO, TypeVar
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clientela.functions import alias_columns
from clientela.functions.numbers import holds
from clientela.llm.staging import lean_staging
from clientela.llm.warc_records import (
    CorruptRecordError,
    format_record,
    gzip_member,
    read_records,
)
from clientela.operators.joins import skew_join
from clientela.session import map_concurrently
from clientela.sources.workspace import resolve_hadoop_path

Item = TypeVar("Item")

RESPONSE, REVISIT = "response", "revisit"

_WARC_SUFFIX = ".warc.gz"
# Standard WARC profile URI for a revisit record with an identical payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PLACEHOLDER_URL = "about:blank"
_CHUNK_BYTES = 1 << 20

_RECORD_SCHEMA = """
    file string, offset long, length long, fields map<string, string>, http_header string, payload binary,
    payload_bytes long, payload_digest string, error string"""


@dataclass(frozen=True)
class ArchiveSettings:
    """Payloads of at least ``least_revisit_bytes`` are deduplicated. Files roll over at about ``file_bytes``."""

    least_revisit_bytes: int = 100
    file_bytes: int = 32 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to the new directory ``output_dir``.

    The payload is the untruncated HTML in UTF-8, with null treated as empty. Among pages with the same payload, the one
    with the lowest id is written as a response, and the rest as revisits that reference it and have no payload. A row
    with a null id is always a response and is never referenced. Duplicate rows are each written, as identical records.
    A null URL becomes ``about:blank``; in other URLs, everything except visible ASCII is percent-encoded. Other columns
    are ignored, and empty input produces no records.

    Duplicates are detected by digest only. Pages are shuffled, by id, only if the revisits are too large to broadcast.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page_cols = alias_columns(
        page_id=F.col("page_id").cast("long"),
        url=F.make_valid_utf8("url"),
        digest=F.sha2(payload, 256),
    )
    pages = pages.select(*page_cols, payload.alias("payload"))
    with lean_staging(pages.sparkSession) as staging:
        candidates = pages.where(
            F.isnotnull("page_id")
            & (F.length("payload") >= settings.least_revisit_bytes)
        )
        revisits = staging.keep(
            _find_revisits(staging.keep(candidates.drop("payload")))
        )
        bundle_bytes = min(settings.file_bytes, _CHUNK_BYTES)
        compress = partial(
            _compress_records,
            f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
            bundle_bytes,
        )
        bundles = skew_join(pages, revisits, ["page_id", "digest"]).mapInArrow(
            compress, "members binary"
        )
        _write_gzip_members(bundles, output_dir, settings.file_bytes // bundle_bytes)


def read_warc(
    spark: SparkSession,
    path: str,
    with_payload: bool = True,
    permissive: bool = False,
    whole_file_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the archives at or under ``path`` into one row per record, verifying its length, CRC-32 and digests.

    Each row has ``record_id``, ``record_type``, ``url``, ``page_id`` (null in third-party archives), the WARC header
    ``fields``, ``http_header``, the raw ``payload``, its size ``payload_bytes`` and hex SHA-256 ``payload_digest``, and
    ``file``, ``offset`` and ``length`` for random access. If a header field is repeated, the last value is used.

    A corrupt record fails the job with its file and offset. If ``permissive``, it becomes a row with an ``error`` and
    no payload, and reading resumes at the next record. Files up to ``whole_file_bytes`` are loaded by Spark from any
    file system it supports. Larger files are streamed in constant memory and must be on a file system that Arrow
    supports, such as HDFS or S3.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{_WARC_SUFFIX}", recursiveFileLookup=True
    )
    is_small = F.col("length") <= whole_file_bytes
    uri = F.col("_metadata.file_path").alias("file")
    files = (
        files.where(is_small)
        .select(uri, "content")
        .union(files.where(~is_small).select(uri, F.lit(None)))
    )
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    records = files.mapInArrow(
        partial(_read_files, to_arrow_schema(schema), with_payload, permissive), schema
    )
    fields = F.col("fields")
    header_cols = alias_columns(
        record_id=fields["warc-record-id"],
        record_type=fields["warc-type"],
        url=fields["warc-target-uri"],
    )
    return records.select(
        *header_cols, fields["page-id"].try_cast("long").alias("page_id"), "*"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload, size and digest from the response it references.

    The response's page id is added as ``refers_to``. ``records`` is the output of ``read_warc`` and is scanned three
    times, so materialize it first. A revisit whose response is missing, corrupt or declares a different digest gets
    nulls and an ``error``. Other records pass through without a shuffle.
    """
    payload_cols = ("payload", "payload_bytes", "payload_digest")
    declared_digest = F.col("fields")["warc-payload-digest"]
    responses = records.where((F.col("record_type") == RESPONSE) & F.isnull("error"))
    responses = responses.groupBy(
        *alias_columns(original_id="record_id", declared=declared_digest)
    )
    originals = responses.agg(
        F.min(F.struct("page_id", *payload_cols)).alias("original")
    )

    is_revisit = holds(F.col("record_type") == REVISIT) & F.isnull("error")
    join_keys = {
        "original_id": F.col("fields")["warc-refers-to"],
        "declared": declared_digest,
    }
    revisits = skew_join(
        records.where(is_revisit).withColumns(join_keys), originals, list(join_keys)
    )
    resolved_cols = {name: F.col("original")[name] for name in payload_cols}
    resolved_cols["error"] = F.when(
        F.isnull("original"), "no intact response holds the payload of this revisit"
    )
    revisits = revisits.withColumns(resolved_cols).select(
        *records.columns, F.col("original.page_id").alias("refers_to")
    )
    return revisits.unionByName(records.where(~is_revisit), allowMissingColumns=True)


def _find_revisits(page_digests: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``digest`` of each page that duplicates an ``original`` with a lower id."""
    groups = page_digests.groupBy("digest").agg(
        *alias_columns(
            original=F.min(F.struct("page_id", "url")), last=F.max("page_id")
        )
    )
    duplicates = skew_join(
        page_digests,
        groups.where(F.col("last") > F.col("original.page_id")),
        ["digest"],
        "inner",
    )
    return (
        duplicates.where(F.col("page_id") > F.col("original.page_id"))
        .select("page_id", "digest", "original")
        .distinct()
    )


def _format_target_uri(url: str | None) -> str:
    return _PLACEHOLDER_URL if url is None else quote(url, safe=string.punctuation)


def _make_record_id(page: dict, digest: str, time: str) -> str:
    """Build a deterministic record id, so that a revisit can reference a record written by another task."""
    capture_key = f"{time} {page['page_id']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _record(page: dict, time: str) -> bytes:
    original = page["original"]
    digest = page["digest"]
    payload = page["payload"]
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _make_record_id(page, digest, time),
        "WARC-Date": time,
        "WARC-Target-URI": _format_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _make_record_id(original, digest, time)
        fields["WARC-Refers-To-Target-URI"] = _format_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = time
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(fields, http_header.encode() + (b"" if original else payload))


def _chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group items into lists, yielding each list once its total size reaches or exceeds ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _compress_records(
    time: str, bundle_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress pages into bundles of concatenated gzip members, each bundle ending in a zero byte.

    A member with less than 16 MiB of content always ends in a zero byte. An empty member is appended when needed.
    """
    members = (
        gzip_member(_record(page, time))
        for batch in batches
        for page in batch.to_pylist()
    )
    for bundle in _chunk_by_size(members, len, bundle_bytes):
        if not bundle[-1].endswith(b"\0"):
            bundle.append(gzip_member(b""))
        yield pa.record_batch({"members": [b"".join(bundle)]})


def _write_gzip_members(
    bundles: DataFrame, output_dir: str, bundles_per_file: int
) -> None:
    """Concatenate the bundles into archive files.

    Uses Spark's text writer because it supports any file system and commits only one attempt of a retried task. It
    appends a line separator to each row, so a bundle's trailing zero byte is stripped and written as that separator.
    """
    spark = bundles.sparkSession
    members = F.col("members")
    rows = bundles.select(
        F.substr(members, F.lit(1), F.length(members) - 1).cast("string")
    )
    rows.write.option("maxRecordsPerFile", bundles_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    file_system, part_glob = resolve_hadoop_path(spark, f"{output_dir}/part-*.txt")

    def rename_to_warc(part_file: JavaObject) -> None:
        name = part_file.getPath().getName().removesuffix(".txt") + _WARC_SUFFIX
        if not file_system.rename(
            part_file.getPath(), resolve_hadoop_path(spark, f"{output_dir}/{name}")[1]
        ):
            raise OSError(f"could not name the archive {name} in {output_dir}")

    map_concurrently(spark, rename_to_warc, file_system.globStatus(part_glob))


def _open_archive(file: str, content: pa.BinaryScalar) -> BinaryIO:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", file))
    return io.BufferedReader(file_system.open_input_file(path), 8 * _CHUNK_BYTES)


def _read_files(
    schema: pa.Schema,
    with_payload: bool,
    permissive: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_rows(file: str, content: pa.BinaryScalar) -> Iterator[dict]:
        with _open_archive(file, content) as stream:
            for record in read_records(stream, with_payload):
                if record.error and not permissive:
                    raise CorruptRecordError(
                        f"{file}, byte {record.offset}: {record.error}"
                    )
                if record.fields or record.error:
                    yield {"file": file, **vars(record)}

    for batch in batches:
        for file, content in zip(
            batch["file"].to_pylist(), batch["content"], strict=True
        ):
            chunks = _chunk_by_size(
                iter_rows(file, content),
                lambda row: row["length"] + len(row["payload"] or b""),
                _CHUNK_BYTES,
            )
            yield from (pa.RecordBatch.from_pylist(chunk, schema) for chunk in chunks)
