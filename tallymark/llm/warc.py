"""Write pages to WARC files and read WARC files into a DataFrame of validated records."""

import io
import math
import re
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    length,
    lit,
    regexp_extract,
    sha2,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymark.functions.columns import ColumnOrName, column
from tallymark.llm.warc_records import (
    WarcRecord,
    format_record,
    gzip_member,
    read_records,
    sha1_label,
)
from tallymark.llm.words import chunk_texts
from tallymark.operators.skew import skew_join
from tallymark.sources.filesystem import change_suffixes
from tallymark.sources.scratch import materialize

_PAGE_URN = "urn:tallymark:page"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_RECORD_SCHEMA = """
    file string, offset bigint, record_type string, record_id string, target_uri string,
    refers_to string, payload_digest string, headers map<string, string>,
    http_headers map<string, string>, payload binary, error string
"""

_BYTES_PER_BATCH = 2**22
_BYTES_PER_HEAD = 2**10


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 4,
    bytes_per_file: int = 2**28,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new folder.

    Each file is read by a single task, so records per file are capped to target ``bytes_per_file``
    uncompressed bytes, based on the mean record size.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is a ``response``, and the rest are payload-free ``revisit`` records referencing it.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Duplicate rows are
    all written, and rows tied for the smallest id are all responses. Pages with a null id are never
    referenced. Other columns are ignored, and empty input produces an archive with no records.
    """
    payload = coalesce(column(html_column), lit("")).cast("binary")
    df = pages.select(
        column(id_column).cast("bigint").alias("id"),
        column(url_column).alias("url"),
        payload.alias("payload"),
        when(length(payload) >= min_revisit_bytes, sha2(payload, 256)).alias("content"),
    )
    metrics = Observation()
    mean_size = zeroifnull(avg(length("payload"))).alias("mean_size")
    content_hashes = materialize(df.observe(metrics, mean_size).select("id", "content"))
    records_per_file = math.ceil(
        bytes_per_file / (_BYTES_PER_HEAD + metrics.get["mean_size"])
    )
    duplicates = (
        content_hashes.groupBy("content")
        .agg(F.min("id").alias("original"), count("content").alias("pages"))
        .where(col("pages") > 1)
    )
    df = skew_join(df, materialize(duplicates), "content", "left", probe=content_hashes)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["payload"]):
                rows = zip(*batch[chunk].to_pydict().values())
                members = [
                    _compress_as_line(_build_record(*page, date), compression_level)
                    for page in rows
                ]
                yield pa.record_batch({"value": members})

    members = df.select("id", "url", "payload", "original").mapInArrow(
        serialize_pages, "value binary"
    )
    writer = members.select(col("value").cast("string")).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        folder, "none", lineSep="\0"
    )
    change_suffixes(pages.sparkSession, folder, ".txt", ".warc.gz")


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    stream_from: Iterable[str] = ("file",),
) -> DataFrame:
    """Read the ``.warc.gz`` files at a path into one row per record, with ``file`` and ``offset``.

    Each file is read sequentially by one task, and every length and digest is verified. A corrupt
    record fails the job if ``strict``; otherwise it yields a row with ``error`` set and reading
    continues. ``payload`` is the HTTP body, or the whole block for non-HTTP records.

    Files whose scheme is in ``stream_from`` are streamed through Arrow and may be of any size. Add
    ``hdfs``, ``s3a`` or ``gs`` if Arrow can reach those filesystems from the executors. For any
    other scheme, Spark loads each file fully into the task's memory.
    """
    files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc.gz")
    uri = col("_metadata.file_path").alias("uri")
    first_file = files.select(uri).first()
    can_stream = first_file is None or first_file.uri.partition(":")[0] in stream_from
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for file_uri, stream in _open_files(batches):
            for record in read_records(stream):
                if strict and record.error:
                    raise ValueError(
                        f"{file_uri} at byte {record.offset}: {record.error}"
                    )
                rows.append(_record_to_row(file_uri, record))
                batch_bytes += _BYTES_PER_HEAD + len(record.payload or b"")
                if batch_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.select(uri, *([] if can_stream else ["content"])).mapInArrow(
        parse_files, schema
    )


def extract_page_id(record_id: ColumnOrName) -> Column:
    """Extract the page id from a record id generated by :func:`write_warc`; null for other ids."""
    return regexp_extract(column(record_id), rf"^<{_PAGE_URN}:(-?\d+):", 1).try_cast(
        "bigint"
    )


def _build_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
    date: str,
) -> bytes:
    digest = sha1_label(payload)
    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{_PAGE_URN}:{page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_SAFE_CHARS),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To"] = f"<{_PAGE_URN}:{original_id}:{digest}>"
    http_head = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return format_record(headers, http_head.encode() + (b"" if is_revisit else payload))


def _compress_as_line(record: bytes, compression_level: int) -> bytes:
    """Gzip a record and drop the trailing zero byte, which Spark restores as the line separator.

    Using the text writer lets Spark handle task retries and any filesystem. A gzip member ends with
    the high byte of its uncompressed size, so a record of 16 MiB or more is followed by an empty
    member to supply the zero.
    """
    member = gzip_member(record, compression_level)
    return (member + gzip_member(b"", compression_level) if member[-1] else member)[:-1]


def _open_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, BinaryIO]]:
    for batch in batches:
        for row_index, uri in enumerate(batch["uri"].to_pylist()):
            if "content" in batch.column_names:
                yield uri, pa.BufferReader(batch["content"][row_index].as_buffer())
            else:
                fs, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
                with io.BufferedReader(
                    fs.open_input_file(path), _BYTES_PER_BATCH
                ) as stream:
                    yield uri, stream


def _record_to_row(file_uri: str, record: WarcRecord) -> dict:
    return {
        "file": file_uri,
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "target_uri": record.headers.get("warc-target-uri"),
        "refers_to": record.headers.get("warc-refers-to"),
        "payload_digest": record.headers.get("warc-payload-digest"),
        **record._asdict(),
    }
