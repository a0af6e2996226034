"""Read and write web pages as ``.warc.gz`` archives with one gzip member per record.

Tasks stream files through PyArrow, so a location can be on a shared mount, HDFS, S3, GCS or any
other file system accessible to both PyArrow and Spark.
"""

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.kernels.batches import Batches
from tastegrid.llm.tables import nulls_last
from tastegrid.llm.warc_format import (
    Record,
    compress_record,
    format_digest,
    read_records,
)
from tastegrid.operators.lookups import look_up
from tastegrid.runtime.files import HadoopFiles
from tastegrid.runtime.scratch import materialize

# Custom header fields, which standard WARC readers ignore.
PAGE_ID = "Page-ID"
REFERS_TO_PAGE_ID = "Refers-To-Page-ID"
PAYLOAD_LENGTH = "Payload-Length"

UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")
_RECORD_SCHEMA = (
    "file string, offset bigint, size bigint, headers map<string, string>, payload binary,"
    " error string"
)
_BUFFER_BYTES = 8 << 20
_BYTES_PER_RECORD = 1_024


def write_warc(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    compression_level: int = 6,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new directory and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and the rest as revisit records. Null ids sort last, and all rows tied for the smallest id are
    responses. A null or empty URL is written as ``about:blank``, and other columns are ignored.
    Empty input produces no archives.

    Each task commits its archive with a rename, so a retry overwrites the file instead of
    duplicating it. The manifest (``file, records, bytes``) is committed last, under ``_manifest``.
    """
    spark = pages.sparkSession
    fs = HadoopFiles(spark, location)
    if fs.exists(location):
        raise FileExistsError(f"{location} already exists")
    directory = fs.qualified(location)

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in _rows(batch))
        members = (
            compress_record(*_record(date, **row), compression_level) for row in rows
        )
        if first := next(members, None):
            yield pa.RecordBatch.from_pylist(
                [_write_warc_file(chain([first], members), directory)]
            )

    schema = "file string, records bigint, bytes bigint"
    manifest = _with_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, schema
    )
    manifest.write.parquet(f"{directory}/_manifest/files")
    return spark.read.schema(schema).parquet(f"{directory}/_manifest/files")


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``.warc.gz`` files in a directory or glob, streaming each file in a single task.

    Returns ``file, offset, size, headers, payload, error``: the gzip member's location, its headers
    keyed by lowercase name, and its content block without any HTTP header. Lengths, checksums and
    digests are validated, and failures are reported in ``error`` instead of failing the job.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Batches) -> Batches:
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            fs, path = _resolve_file_system(uri)
            with fs.open_input_file(path) as file:
                for records in _batch_records(
                    read_records(io.BufferedReader(file, _BUFFER_BYTES))
                ):
                    yield pa.record_batch(
                        [[uri] * len(records), *zip(*records)], schema
                    )

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(location)
    )
    return files_df.select("path").mapInArrow(read_partition, _RECORD_SCHEMA)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id, url, payload, digest``, plus the ``original`` page for each revisit."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    page = F.struct(nulls_last("page_id").alias("order"), "page_id", "url")
    originals_df = materialize(
        payloads_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(page).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    is_revisit = nulls_last("page_id") > F.col("original.order")
    joined_df = look_up(payloads_df, originals_df, "digest", "left")
    return joined_df.withColumn("original", F.when(is_revisit, F.col("original")))


def _rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for offset in range(0, batch.num_rows, chunk_size):
        yield from batch.slice(offset, chunk_size).to_pylist()


def _record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    original: dict | None,
) -> tuple[dict[str, object], bytes]:
    """Build the WARC headers and content block for a page."""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": format_digest(digest),
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID: page_id,
        PAYLOAD_LENGTH: len(payload),
    }
    if not original:
        return headers, _HTTP_HEAD % len(payload) + payload
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original["page_id"], original["url"], digest),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        REFERS_TO_PAGE_ID: original["page_id"],
    }
    return headers | revisit_headers, _HTTP_HEAD % len(payload)


def _record_id(page_id: int | None, url: str | None, digest: bytes) -> str:
    """Build a deterministic id, so a revisit can reference its original from any task or retry."""
    record_hash = hashlib.sha1(digest + repr((page_id, url)).encode()).digest()
    return f"<{uuid.UUID(bytes=record_hash[:16], version=5).urn}>"


def _target_uri(url: str | None) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), url or "about:blank")


def _write_warc_file(members: Iterable[bytes], directory: str) -> dict[str, object]:
    fs, path = _resolve_file_system(directory)
    name = f"part-{TaskContext.get().partitionId():07d}.warc.gz"
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.pending"
    num_records = 0
    num_bytes = 0
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        for member in members:
            num_records, num_bytes = num_records + 1, num_bytes + file.write(member)
    fs.move(temp_path, f"{path}/{name}")
    return {"file": f"{directory}/{name}", "records": num_records, "bytes": num_bytes}


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve an unescaped Hadoop URI to a PyArrow file system and path, mapping s3a/s3n to s3."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))


def _batch_records(records: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += _BYTES_PER_RECORD + len(record.payload or b"")
        if batch_bytes >= _BUFFER_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
