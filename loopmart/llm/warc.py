"""Write pages to compressed WARC archives and read them back.

Tasks stream files through Arrow's file systems, so a folder may be on a shared mount, HDFS, S3 or
any other store Arrow supports. Each task holds one record in memory, plus its batch of rows.
"""

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loopmart.llm.scratch import checkpoint_and_release_shuffles
from loopmart.llm.warc_format import (
    CorruptRecordError,
    Record,
    encode_record,
    read_records,
    format_sha1_digest,
)
from loopmart.operators.materialize import broadcast_if_small
from loopmart.sources.folders import qualify_path, list_child_names

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_BYTES_PER_ROW = 1024
_BUFFER_BYTES = 1 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    archive_bytes: int = 256 << 20,
    compression_level: int = 3,
) -> DataFrame:
    """Write a record for each row (``page_id``, ``url``, ``html``) into a new or empty folder.

    Returns the ``path`` and page count of each archive. A task rolls over to a new archive after
    ``archive_bytes``. It writes to a hidden temporary file and renames it on completion, so a
    failed attempt leaves no partial archive and a retry writes the same archives to the same paths.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is
    written as a response and the others as revisits of it. Rows tied for that id are all responses,
    and null ids rank lowest. A null html becomes an empty payload, and a null URL ``about:blank``.
    Whitespace and control characters in URLs are percent-encoded. Other columns are not written.
    """
    spark = pages.sparkSession
    if list_child_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("content", F.sha2("payload", 256))
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    write_partition = partial(
        _write_partition,
        folder=qualify_path(spark, folder),
        date=f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
        level=compression_level,
    )
    return checkpoint_and_release_shuffles(
        captures.join(broadcast_if_small(originals), "content", "left")
        .select("page_id", "url", "payload", "content", "original_id")
        .sortWithinPartitions("page_id", "content", "url")
        .mapInArrow(write_partition, "path string, n_pages bigint")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc.gz`` file in a folder."""
    options = {"pathGlobFilter": "*.warc.gz", "recursiveFileLookup": True}
    return spark.read.load(folder, "binaryFile", **options).select("path")


def read_archives(archives: DataFrame, strict: bool = True) -> DataFrame:
    """Read the archives in the ``path`` column as ``RECORD_SCHEMA`` rows, one task per archive.

    Each gzip member must contain one record that matches its Content-Length and digests. A corrupt
    record fails the job in ``strict`` mode; otherwise it yields a row with an ``error`` and reading
    continues. Null and duplicate paths are ignored. See also ``resolve_revisits``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            file_system, location = _resolve_filesystem(path)
            with file_system.open_input_file(location) as stream:
                for record in read_records(stream):
                    if strict and record.error:
                        raise CorruptRecordError(
                            f"{path} at byte {record.offset}: {record.error}"
                        )
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += _BYTES_PER_ROW + len(record.payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    paths = archives.select("path").dropna().distinct()
    return paths.repartition(max(1, paths.count())).mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload_bytes", "payload")
) -> DataFrame:
    """Return responses and revisits, filling each revisit's ``columns`` from its original response.

    ``refers_to`` is that response's page id. If the response is missing, all of these are null.
    ``records`` is scanned twice, so materialize it first with only the required columns.
    """
    originals = (
        records.where("record_type = 'response'")
        .select(
            F.col("record_id").alias("refers_to_record"), F.struct("page_id", *columns)
        )
        .toDF("refers_to_record", "original")
        .dropDuplicates(["refers_to_record"])
    )
    referenced_ids = records.select("refers_to_record").distinct()
    originals = checkpoint_and_release_shuffles(
        originals.join(referenced_ids, "refers_to_record", "left_semi")
    )
    is_revisit = F.col("record_type") == "revisit"
    original = F.col("original")
    return (
        records.where("record_type IN ('response', 'revisit')")
        .join(originals, "refers_to_record", "left")
        .withColumns(
            {c: F.when(is_revisit, original[c]).otherwise(F.col(c)) for c in columns}
        )
        .withColumn("refers_to", F.when(is_revisit, original["page_id"]))
        .drop("original")
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    file_system, location = _resolve_filesystem(folder)
    gzip_members = (
        encode_record(
            *_build_page_record(date, *(value.as_py() for value in row)), level
        )
        for batch in batches
        for row in zip(*batch.columns)
    )
    for archive_index, first_member in enumerate(gzip_members):
        file_name = (
            f"pages-{TaskContext.get().partitionId():05}-{archive_index:03}.warc.gz"
        )
        temp_path = f"{location}/.{file_name}.{uuid.uuid4().hex}"
        file_system.create_dir(location)
        n_pages = bytes_written = 0
        with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            stream.write(encode_record(*_build_warcinfo_record(date, file_name), level))
            for member in chain([first_member], gzip_members):
                n_pages, bytes_written = n_pages + 1, bytes_written + stream.write(
                    member
                )
                if bytes_written >= archive_bytes:
                    break
        file_system.move(temp_path, f"{location}/{file_name}")
        yield pa.record_batch({"path": [f"{folder}/{file_name}"], "n_pages": [n_pages]})


def _build_warcinfo_record(date: str, file_name: str) -> tuple[dict, bytes]:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return headers, b"software: loopmart\r\nformat: WARC File Format 1.1\r\n"


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    content_hash: str,
    original_id: int | None,
) -> tuple[dict, bytes]:
    is_revisit = original_id not in (None, page_id)
    target_uri = re.sub(
        r"[\x00-\x20\x7F]", lambda match: f"%{ord(match[0]):02X}", url or "about:blank"
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, content_hash, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        "WARC-Page-ID": page_id,
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(original_id, content_hash, date) if is_revisit else None
        ),
        "WARC-Payload-Digest": format_sha1_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    return headers, _HTTP_HEADER_TEMPLATE % len(payload) + (
        b"" if is_revisit else payload
    )


def _record_id(*parts: object) -> str:
    """Build a deterministic record id, so any task can write a revisit before its response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, '/'.join(map(str, parts))).urn}>"


def _record_to_row(path: str, record: Record) -> dict:
    headers = record.headers
    page_id_match = re.fullmatch("-?[0-9]{1,19}", headers.get("warc-page-id", ""))
    return {
        "archive": path,
        "offset": record.offset,
        "length": record.length,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "refers_to_record": headers.get("warc-refers-to"),
        "page_id": page_id_match and int(page_id_match[0]),
        "url": headers.get("warc-target-uri"),
        "captured_at": headers.get("warc-date"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": None if record.error else len(record.payload),
        "payload": record.payload,
        "error": record.error,
    }


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and location for a Hadoop path, which is not percent-encoded."""
    if path.startswith(("file:", "/")):
        return LocalFileSystem(), os.path.normpath(path.removeprefix("file:"))
    uri = re.sub("^s3[an]:", "s3:", path)
    return FileSystem.from_uri(
        re.sub("[% ?#]", lambda match: f"%{ord(match[0]):02X}", uri)
    )
