"""Read and write WARC 1.1 archives of pages, storing duplicate payloads as revisit records.

Each record is a separate gzip member, so an index can reference it by offset. Tasks stream the
archives through PyArrow, so the folder must be on a mounted disk, HDFS, S3, GCS or Azure. Every task
attempt writes under a new file name, and only archives listed in the ``manifest`` table are valid.
Spark commits that table, so failed or retried tasks do not duplicate records.
"""

import base64
import gzip
import hashlib
import itertools
import re
import string
import uuid
import zlib
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plugtide.llm.joins import salted_join
from plugtide.llm.words import batch_by_size, to_utf8_bytes
from plugtide.operators.skew import broadcast_if_small, get_shuffle_partitions
from plugtide.scratch import Scratch, materialize
from plugtide.sources.filesystem import Folder

# A revisit record has several hundred bytes of headers, so smaller payloads are cheaper to store again.
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20
_RECORDS_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``(page_id, url, html)`` into a new folder, and return its manifest.

    The payload is the UTF-8 encoded html. Payloads of at least ``min_revisit_bytes`` are deduplicated:
    the page with the highest ``page_id`` gets a response record and its duplicates get revisit records.

    Null html is treated as empty, a null or empty url as ``about:blank``, and a null ``fetched_at`` as
    the Unix epoch. A page with a null id is written as a response and excluded from deduplication.
    Duplicate rows produce duplicate records, and rows that tie for the highest id are all responses.
    Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    folder_uri = _to_arrow_uri(spark, folder)
    epoch_seconds = F.coalesce(F.unix_seconds(fetched_at), F.lit(0))
    fetched_at_utc = F.timestamp_add(
        "SECOND", epoch_seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    normalized_pages = pages.select(
        F.col("page_id").cast("bigint"),
        F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit("about:blank"))
        .cast("binary")
        .alias("url"),
        F.date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        records = (
            _build_page_record(**page)
            for batch in batches
            for page in batch.to_pylist()
        )
        for first_record in records:
            name = f"{uuid.uuid4().hex}.warc.gz"
            fs.create_dir(path)
            with fs.open_output_stream(
                f"{path}/{name}", compression=None, buffer_size=1 << 20
            ) as archive:
                size = count = 0
                for record in itertools.chain([first_record], records):
                    size, count = size + archive.write(record), count + 1
                    if size >= archive_bytes:
                        break
            yield pa.record_batch(
                {"archive": [name], "records": [count], "bytes": [size]}
            )

    with Scratch(spark) as scratch:
        large_pages = normalized_pages.where(
            (F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()
        )
        revisits = scratch.materialize(
            _find_revisits(scratch.materialize(large_pages.drop("payload")))
        )
        pages_to_write = normalized_pages.join(
            broadcast_if_small(revisits), ["page_id", "content"], "left"
        ).drop("content")
        manifest = pages_to_write.mapInArrow(
            write_partition, "archive string, records bigint, bytes bigint"
        )
        return materialize(manifest, path=f"{folder}/manifest")


def read_records(
    spark: SparkSession, folder: str, with_payload: bool = False
) -> DataFrame:
    """Read the output of ``write_archives`` as one row per record, with its archive, offset and length.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload. For a response they
    are validated against the bytes read. A revisit has an empty ``payload``, and its ``refers_to`` is
    the ``page_id`` of the original response.
    """
    folder_uri = _to_arrow_uri(spark, folder)
    schema = (
        _RECORDS_SCHEMA.append(pa.field("payload", pa.binary()))
        if with_payload
        else _RECORDS_SCHEMA
    )

    def iter_archive_records(name: str) -> Iterator[dict]:
        fs, path = FileSystem.from_uri(folder_uri)
        with fs.open_input_stream(
            f"{path}/{name}", compression=None, buffer_size=1 << 20
        ) as archive:
            for offset, length, record in _iter_gzip_members(archive):
                yield _parse_record(record) | {
                    "archive": name,
                    "offset": offset,
                    "length": length,
                }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive_names = (
            name for batch in batches for name in batch["archive"].to_pylist()
        )
        records = itertools.chain.from_iterable(
            map(iter_archive_records, archive_names)
        )
        for batch_rows in batch_by_size(
            records, lambda record: len(record["payload"]) + 1024, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    manifest = spark.read.schema("archive string").parquet(f"{folder}/manifest")
    return manifest.repartition(get_shuffle_partitions(manifest)).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3[an]:", "s3:", Folder(spark, folder).uri())


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``content`` hash of each duplicate page, with the ``original`` it refers to."""
    original = F.max(F.struct("page_id", "url", "date")).alias("original")
    content_groups = pages.groupBy("content").agg(
        original, F.min("page_id").alias("least")
    )
    duplicate_groups = content_groups.where(
        F.col("least") < F.col("original.page_id")
    ).drop("least")
    joined = salted_join(
        pages.select("page_id", "content"),
        duplicate_groups,
        "content",
        spread_by="page_id",
    )
    return joined.where(F.col("page_id") != F.col("original.page_id")).distinct()


def _encode_target_uri(url: bytes) -> str:
    """Percent-encode the bytes of the url that are not safe in a header line."""
    return quote(url, safe=string.punctuation)


def _build_record_id(digest: str, page_id: int | None, url: bytes, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{_encode_target_uri(url)} {date} {page_id} {digest}').urn}>"


def _build_header_block(first_line: str, headers: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def _build_page_record(
    page_id: int | None, url: bytes, date: str, payload: bytes, original: dict | None
) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _build_header_block("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _build_record_id(digest, page_id, url, date),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": digest,
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _build_record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return gzip.compress(
        _build_header_block("WARC/1.1", warc_headers) + block + _BLANK_LINE,
        compresslevel=4,
        mtime=0,
    )


def _iter_gzip_members(archive: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or archive.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        parts = [decompressor.decompress(pending)]
        length = len(pending)
        while not decompressor.eof:
            if not (chunk := archive.read(_READ_BYTES)):
                raise EOFError(f"The archive ends within the record at offset {offset}")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        pending = decompressor.unused_data
        yield offset, length - len(pending), b"".join(parts)
        offset += length - len(pending)


def _split_headers(data: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = data.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _parse_record(record: bytes) -> dict:
    warc_headers, body = _split_headers(record)
    http_headers, payload = _split_headers(body[: int(warc_headers["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = base64.b32decode(warc_headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    if warc_headers["WARC-Type"] == "response" and (
        len(payload),
        hashlib.sha1(payload).digest(),
    ) != (size, digest):
        raise ValueError(
            f"The payload of {warc_headers['WARC-Record-ID']} does not match its headers"
        )
    page_id, refers_to = (
        int(warc_headers[key]) if key in warc_headers else None
        for key in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": warc_headers["WARC-Target-URI"],
        "date": warc_headers["WARC-Date"],
        "record_type": warc_headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": size,
        "payload_digest": digest.hex(),
        "payload": payload,
    }
