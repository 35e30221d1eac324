"""Write web pages to WARC archives and read archives back, including corrupted ones.

Tasks stream the files through Arrow's file systems (local or mounted, S3, GCS, HDFS), so an archive may be far
larger than memory.
"""

import io
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, nullif, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.llm.warc_format import (
    BLANK_LINE,
    Gap,
    Record,
    digest,
    serialize_record,
    recover_records,
)
from tickloom.sources.files import FileSystemClient
from tickloom.workspace import materialize

PAGE_HEADER = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES, _BATCH_ROWS = 1 << 22, 2_000
_ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "gap_end": pa.int64(),
        "gap_reason": pa.string(),
    }
)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if re.match(r"(?!file:)[a-z][a-z0-9]*://", path):
        return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))
    return LocalFileSystem(), re.sub("^file:/+", "/", path)


def _make_record_id(page_id: str | None, payload_digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {payload_digest}').urn}>"


def _encode_header_value(text: str) -> str:
    return quote(text, safe=string.punctuation)


def _serialize_page(page: dict, date: str, gzip_level: int | None) -> bytes:
    payload = page["payload"]
    payload_digest = digest(page["payload"])
    is_revisit = page["original_id"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page["page_id"], payload_digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_header_value(page["url"] or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_HEADER] = _encode_header_value(page["page_id"])
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(page["original_id"], payload_digest),
        }
    return serialize_record(
        headers,
        _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload),
        gzip_level,
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's payload and the ID of the page it revisits. The lookup table holds only duplicate payloads
    and is materialized, so Spark broadcasts it if it is small and otherwise splits skewed join partitions.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("pages"))
        .where("pages > 1")
    )
    return hashed_pages.join(
        materialize(originals, "originals"), "content", "left"
    ).select(
        col("page_id").cast("string"),
        "url",
        "payload",
        nullif("original_id", "page_id").cast("string").alias("original_id"),
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    gzip_level: int | None = 3,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``pages`` (page_id, url, html) to a new ``output_dir`` and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ID becomes a response record
    and the others become revisit records. A null html is written as an empty payload and a null url as
    ``about:blank``. A page with a null ID has no ``Page-ID`` header and is never a revisit target. Duplicate rows
    produce duplicate records. Other columns are ignored.

    Each partition is written to one hidden temporary file and then renamed. A retried task therefore overwrites
    only its own file, and readers never see a partial file.
    """
    fs_client = FileSystemClient(pages.sparkSession, output_dir)
    if fs_client.exists(output_dir):
        raise FileExistsError(output_dir)
    fs_client.make_folder(output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        fs, dir_path = _resolve_filesystem(output_dir)
        file_name = f"pages-{TaskContext.get().partitionId():06d}.warc{'' if gzip_level is None else '.gz'}"
        temp_path = f"{dir_path}/.{uuid.uuid4().hex}"
        record_count = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for batch in chain([first_batch], batches):
                for page in batch.to_pylist():
                    file.write(_serialize_page(page, date, gzip_level))
                record_count += len(batch)
        fs.move(temp_path, f"{dir_path}/{file_name}")
        yield pa.record_batch({"records": [record_count]})

    counts = _with_revisit_targets(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records bigint"
    )
    return counts.agg(F.sum("records")).first()[0] or 0


def _entry_to_row(file_path: str, entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return {
            "file": file_path,
            "start": entry.start,
            "gap_end": entry.end,
            "gap_reason": entry.reason,
        }
    row = {
        "file": file_path,
        "start": entry.start,
        "headers": list(entry.headers.items()),
        "payload": entry.block,
    }
    if entry.headers.get("content-type", "").startswith("application/http"):
        row["http_head"], _, row["payload"] = entry.block.partition(BLANK_LINE)
    return row | {"payload_digest": digest(row["payload"])}


def read_warc(
    spark: SparkSession, path: str, max_record_bytes: int = 1 << 29
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path``, returning one row per valid record or gap.

    Every row has its file and start offset. Record rows have headers (with lowercase names), http_head if present,
    the payload and its digest. Gap rows have gap_end and gap_reason, and mark byte ranges that were quarantined
    because they failed gzip framing, header, length or block digest validation, or contain a record larger than
    ``max_record_bytes``. Source files are never modified. Empty files and directories produce no rows.
    """

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, file_path = _resolve_filesystem(uri)
            with io.BufferedReader(
                fs.open_input_file(file_path), _BUFFER_BYTES
            ) as file:
                for entry in recover_records(file, max_record_bytes):
                    rows.append(_entry_to_row(uri, entry))
                    buffered_bytes += len(rows[-1].get("payload", b""))
                    if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)

    # Spark lists the files and packs them into tasks by size. Selecting only the path avoids reading their contents.
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(path)
        .select("path")
        .mapInArrow(read_files, from_arrow_schema(_ENTRY_SCHEMA))
    )


class ArchiveIndex(NamedTuple):
    """Index of the records and gaps in a set of WARC archives.

    ``records`` has file, start, record_id, record_type, url, page_id, payload_bytes, payload_digest and refers_to.
    For a revisit, the last three are the payload size, payload digest and page ID of the original record, and are
    null if that record is missing. ``gaps`` is the quarantine log: file, start, end, reason.
    """

    records: DataFrame
    gaps: DataFrame


def index_archives(entries: DataFrame) -> ArchiveIndex:
    """Materialize the output of :func:`read_warc` in one pass, without payloads, and resolve revisit records."""
    column_to_header = {
        "record_id": "warc-record-id",
        "record_type": "warc-type",
        "url": "warc-target-uri",
        "page_id": PAGE_HEADER.lower(),
        "original": "warc-refers-to",
    }
    header_cols = {
        column: col("headers")[header] for column, header in column_to_header.items()
    }
    metadata = entries.withColumns(
        {**header_cols, "payload_bytes": length("payload").cast("bigint")}
    )
    metadata = materialize(
        metadata.drop("headers", "http_head", "payload"), "archive-index"
    )

    record_cols = ["file", "start", "record_id", "record_type", "url", "page_id"]
    non_revisits = metadata.where("record_type != 'revisit'")
    originals = non_revisits.select(
        col("record_id").alias("original"),
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    revisits = metadata.where("record_type = 'revisit'").select(
        *record_cols, "original"
    )
    resolved = revisits.join(originals.distinct(), "original", "left").drop("original")
    gaps = metadata.where("gap_reason IS NOT NULL").select(
        "file", "start", "gap_end", "gap_reason"
    )
    return ArchiveIndex(
        resolved.unionByName(
            non_revisits.select(*record_cols, "payload_bytes", "payload_digest"),
            allowMissingColumns=True,
        ),
        gaps.toDF("file", "start", "end", "reason"),
    )
