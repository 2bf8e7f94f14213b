"""Write web pages to WARC archives, with revisit records for duplicate payloads, and read them.

Tasks stream the archives to and from shared storage. Each archive is read sequentially by a single
task, so the writer rolls over to a new file at a fixed size.
"""

from __future__ import annotations

import io
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftlake.llm.tasks import SLICE_BYTES, slice_batch
from shiftlake.llm.warc_records import compress_record, read_records
from shiftlake.operators.joins import join_lookup
from shiftlake.sources.file_tasks import resolve_filesystem
from shiftlake.sources.files import list_files
from shiftlake.sources.scratch import materialize
from shiftlake.sources.storage import Storage, join_path

MANIFEST = "manifest.parquet"
PAGE_ID_HEADER = "WARC-Page-ID"
# The profile that the WARC standard defines for a revisit with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URI = re.compile(r"[\s\x00-\x1f\x7f]")
_RECORDS_SCHEMA = (
    "archive string, offset long, headers map<string,string>, payload binary, "
    "payload_bytes long, payload_digest string, error string"
)
_ROW_BYTES = 2048


@dataclass(frozen=True)
class ArchiveSettings:
    """WARC writer settings.

    Payloads under ``min_revisit_bytes`` are not deduplicated, as a revisit would be no smaller.
    """

    min_revisit_bytes: int = 100
    archive_bytes: int = 256 * 1024**2
    level: int = 4


def write_archives(
    pages: DataFrame,
    output_dir: str,
    settings: ArchiveSettings = ArchiveSettings(),
    captured_at: datetime | None = None,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html``; other columns are ignored.

    Among pages with the same payload, the lowest id becomes the response and the rest become
    revisits. Rows tied for that id are all responses, and null ids sort last. A null ``html`` is
    written as an empty payload and a null ``url`` as ``about:blank``. Payloads are never truncated,
    and empty input produces no archive.

    Each task attempt writes its own files, and the manifest lists only those from committed
    attempts, so executor loss neither drops nor duplicates records. A directory that already has a
    manifest is never overwritten.
    """
    payloads = pages.select(
        "page_id",
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    )
    payloads = payloads.withColumn("digest", F.sha2("payload", 256))
    first_page = F.min(
        F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")
    )
    duplicates = (
        payloads.where(F.length("payload") >= settings.min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )
    duplicates = materialize(duplicates, "repeated-payloads")
    joined = join_lookup(
        payloads, duplicates.drop("row_count"), ["digest"], counts=duplicates
    )
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    records = joined.withColumn("original", F.when(is_revisit, F.col("original")))

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    uri = Storage(pages.sparkSession).uri(output_dir)
    write_partition = partial(_write, folder_uri=uri, settings=settings, date=date)
    manifest = records.mapInArrow(
        write_partition, "file_name string, size long, records long"
    )
    manifest.write.parquet(join_path(output_dir, MANIFEST))


def read_archives(
    spark: SparkSession, input_dir: str, keep_payloads: bool = True
) -> DataFrame:
    """Read the archives listed in the manifest, or all ``*.warc.gz`` files if there is none.

    Returns one row per record: ``archive``, the gzip member's ``offset``, ``headers`` keyed by
    lowercase name, and the record's own ``payload``, ``payload_bytes`` and ``payload_digest`` (hex
    SHA-256). The checksum, framing and declared digests are verified; a corrupt record has an
    ``error`` instead.
    """
    storage = Storage(spark)
    manifest_path = join_path(input_dir, MANIFEST)
    if storage.exists(manifest_path):
        archives = spark.read.parquet(manifest_path)
    else:
        parent, _, name = storage.absolute(input_dir).rpartition("/")
        files = list_files(spark.range(1).select(F.lit(name).alias("folder")), parent)
        archives = files.where(F.col("file_name").endswith(".warc.gz"))

    schema = StructType.fromDDL(_RECORDS_SCHEMA)
    read_partition = partial(
        _read,
        folder_uri=storage.uri(input_dir),
        schema=to_arrow_schema(schema),
        keep_payloads=keep_payloads,
    )
    file_names = archives.select("file_name").repartitionByRange(
        archives.count() or 1, "file_name"
    )
    return file_names.mapInArrow(read_partition, schema)


def page_records(records: DataFrame) -> DataFrame:
    """Return page metadata for each record, resolving revisits to their responses.

    The columns are ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url, error)``.
    A revisit takes the size and digest of the referenced response, and ``refers_to`` holds that
    response's page id. If no such response has the declared digest, it gets an ``error`` instead.
    """
    headers = F.col("headers")
    pages = records.select(
        headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        "error",
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
        headers["warc-payload-digest"].alias("declared"),
    )
    pages = materialize(pages, "page-records")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    keys = ["response_id", "declared"]
    valid_df = pages.where(
        (F.col("record_type") == "response") & F.col("error").isNull()
    )
    response = F.min(F.struct("page_id", "payload_bytes", "payload_digest")).alias(
        "response"
    )
    resolved = join_lookup(
        pages.where(is_revisit), valid_df.groupBy(keys).agg(response), keys
    )
    missing_error = F.when(
        F.col("response").isNull(), "the response that it revisits is missing"
    )
    resolved = resolved.withColumns(
        {
            "payload_bytes": F.col("response.payload_bytes"),
            "payload_digest": F.col("response.payload_digest"),
            "refers_to": F.col("response.page_id"),
            "error": F.coalesce("error", missing_error),
        }
    )
    return resolved.unionByName(
        pages.where(~is_revisit), allowMissingColumns=True
    ).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "error",
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _target_uri(url: str | None) -> str:
    """Percent-encode URL characters that could terminate or fold a header line."""
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def _build_gzip_member(page: dict, date: str, level: int) -> bytes:
    original = page["original"]
    digest = page["digest"]
    payload = page["payload"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_HEADER] = quote(str(page["page_id"]))
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original["page_id"], digest),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    return compress_record(
        headers, http_header if original else http_header + payload, level
    )


def _write(
    batches, folder_uri: str, settings: ArchiveSettings, date: str
) -> Iterator[pa.RecordBatch]:
    fs, directory = resolve_filesystem(folder_uri)
    pages = (
        page
        for batch in batches
        for part in slice_batch(batch)
        for page in part.to_pylist()
    )
    for first_page in pages:
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        size = 0
        record_count = 0
        fs.create_dir(directory)
        with fs.open_output_stream(
            posixpath.join(directory, name), None, SLICE_BYTES
        ) as archive:
            for page in chain([first_page], pages):
                size += archive.write(_build_gzip_member(page, date, settings.level))
                record_count += 1
                if size >= settings.archive_bytes:
                    break
        yield pa.record_batch(
            {"file_name": [name], "size": [size], "records": [record_count]}
        )


def _read(
    batches, folder_uri: str, schema: pa.Schema, keep_payloads: bool
) -> Iterator[pa.RecordBatch]:
    fs, directory = resolve_filesystem(folder_uri)
    for name in (name for batch in batches for name in batch["file_name"].to_pylist()):
        with fs.open_input_file(posixpath.join(directory, name)) as archive:
            records = read_records(
                io.BufferedReader(archive, SLICE_BYTES), keep_payloads
            )
            yield from _to_record_batches(
                ({"archive": name, **vars(record)} for record in records), schema
            )


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += _ROW_BYTES + len(row["payload"] or b"")
        if buffer_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)
