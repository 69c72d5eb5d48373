"""Write, normalise and read WARC archives.

An archive compressed as a single gzip stream can only be read sequentially. ``normalise_archives`` decompresses it
once, writes each record as a separate gzip member and stores the member offsets in a sidecar index.
``read_index`` and ``read_records`` then give any task random access to any record.

Tasks stream files through ``pyarrow.fs`` and hold one record in memory at a time. A file gets its final name only
once complete, and task retries write to the same names, so executor loss cannot drop or duplicate records.
"""

import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import AbstractContextManager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, regexp_extract
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from estateflow.llm.batches import SLICE_BYTES
from estateflow.llm.warc_format import (
    Record,
    build_record,
    parse_records,
    payload_digest,
    split_http,
)
from estateflow.operators.joins import skew_safe_join
from estateflow.sources.files import arrow_uri, complete_file
from estateflow.sources.filesystem import exists, make_folder
from estateflow.workspace import materialize

INDEX_SUFFIX = ".index.jsonl"
COMPRESSION_LEVEL = 3

_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_type string, record_id string, target_uri string"
_RECORDS_SCHEMA = f"{_INDEX_SCHEMA}, refers_to string, payload binary, payload_bytes bigint, payload_digest string"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 2**20
_MAX_BATCH_ROWS = 256


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write ``page_id, url, html`` to a new folder as one gzip stream per partition and return ``path, records``.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the lowest id becomes a response record and the others become revisit records
    that refer to it. Every row produces a record, including duplicate rows; a row with a null id is always a
    response. A null URL becomes ``about:blank``. Other columns are ignored, and an empty input produces no archive.
    """
    spark = pages.sparkSession
    if exists(spark, folder):
        raise FileExistsError(folder)
    output_uri = arrow_uri(spark, folder)
    collection_urn = uuid.uuid4().urn
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, count = _rows(batches), 0
        if (first_row := next(rows, None)) is None:
            return
        path = f"{output_uri}/pages-{TaskContext.get().partitionId():06}.warc.gz"
        with _create_file(path) as file, gzip.GzipFile(
            "", "wb", COMPRESSION_LEVEL, file, mtime=0
        ) as archive:
            for count, page in enumerate(chain([first_row], rows), 1):
                archive.write(_build_page_record(page, collection_urn, date).encode())
        yield pa.record_batch({"path": [path], "records": [count]})

    pages = pages.selectExpr(
        "page_id", "url", "CAST(coalesce(html, '') AS BINARY) AS payload"
    )
    hashed_pages = pages.withColumn("digest", expr("unhex(sha2(payload, 256))"))
    hashed_pages = hashed_pages.join(
        _find_revisits(hashed_pages, min_revisit_bytes), ["page_id", "digest"], "left"
    )
    return materialize(
        hashed_pages.mapInArrow(write_partition, "path string, records bigint"),
        "archives",
    )


def extract_page_id(record_id: str) -> Column:
    """Extract the page id from a column of record ids generated by ``write_archives``."""
    return regexp_extract(record_id, "#(-?[0-9]+)>$", 1).try_cast("bigint")


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return pages with a duplicate payload and the original's id as ``refers_to``. Only digests are shuffled."""
    eligible = pages.where(
        col("page_id").isNotNull() & (length("payload") >= min_bytes)
    )
    digests = materialize(eligible.select("page_id", "digest"), "digests")
    groups = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    duplicates = skew_safe_join(
        digests, groups.where("refers_to < last"), ["digest"]
    ).where("page_id > refers_to")
    return materialize(
        duplicates.select("page_id", "digest", "refers_to").distinct(), "revisits"
    )


def _build_page_record(page: dict, collection_urn: str, date: str) -> Record:
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid.uuid4().urn}>"
            if page["page_id"] is None
            else f"<{collection_urn}#{page['page_id']}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{collection_urn}#{page['refers_to']}>",
        }
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return build_record(headers, http_head.encode() + (b"" if is_revisit else payload))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite the archive at each ``path`` URI into ``folder``, with one gzip member per record and an index.

    Inputs may be single-member gzip, multi-member gzip or uncompressed; records are copied byte for byte. Returns
    ``path, archive, records, error``. For a corrupt or missing archive, any records read before the failure are
    kept and the failure is reported in ``error``. Null and duplicate paths are skipped. Each archive is processed
    by a single task.
    """
    spark = archives.sparkSession
    make_folder(spark, folder)
    output_uri = arrow_uri(spark, folder)
    paths = materialize(archives.select("path").dropna().distinct(), "paths")
    report_schema = StructType.fromDDL(
        "path string, archive string, records bigint, error string"
    )
    arrow_schema = to_arrow_schema(report_schema)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_batches(
            (_normalise_archive(row["path"], output_uri) for row in _rows(batches)),
            arrow_schema,
        )

    return materialize(
        paths.repartition(max(paths.count(), 1)).mapInArrow(
            normalise_partition, report_schema
        ),
        "archives",
    )


def _normalise_archive(path: str, output_uri: str) -> dict:
    stem = posixpath.basename(path).removesuffix(".gz").removesuffix(".warc")
    # The path hash prevents collisions between archives with the same name in different folders.
    name = f"{hashlib.sha256(path.encode()).hexdigest()[:16]}-{''.join(filter(str.isalnum, quote(stem)))}.warc.gz"
    report = {"path": path, "archive": name, "records": 0}
    offset = 0

    def iter_valid_records() -> Iterator[Record]:
        try:
            with _open_file(path) as file:
                yield from parse_records(
                    gzip.open(file) if file.peek(2).startswith(_GZIP_MAGIC) else file
                )
        except (
            ValueError,
            EOFError,
            FileNotFoundError,
            gzip.BadGzipFile,
            zlib.error,
        ) as error:
            report["error"] = str(error)

    with _create_file(f"{output_uri}/{name}{INDEX_SUFFIX}") as index, _create_file(
        f"{output_uri}/{name}"
    ) as archive:
        for record in iter_valid_records():
            member = gzip.compress(record.encode(), COMPRESSION_LEVEL, mtime=0)
            entry = {
                "archive": name,
                "offset": offset,
                "length": len(member),
                **_extract_index_fields(record.headers),
            }
            archive.write(member)
            index.write(json.dumps(entry).encode() + b"\n")
            offset += len(member)
            report["records"] += 1
    return report


def _extract_index_fields(headers: dict[str, str]) -> dict[str, str | None]:
    column_to_header = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "target_uri": "warc-target-uri",
    }
    return {column: headers.get(header) for column, header in column_to_header.items()}


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the indexes of normalised archives as ``archive, offset, length, record_type, record_id, target_uri``."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records for rows from ``read_index``, adding ``refers_to, payload, payload_bytes, payload_digest``.

    The size and digest (Base32 SHA-1) are computed from the payload. A revisit record has a null payload and
    reports the size and digest that its headers declare for the original payload.
    """
    source_uri = arrow_uri(index.sparkSession, folder)
    spark_schema = StructType.fromDDL(_RECORDS_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def fetch_records(entries: Iterable[dict]) -> Iterator[dict]:
        for name, members in groupby(entries, itemgetter("archive")):
            with _open_file(f"{source_uri}/{name}") as file:
                for entry in members:
                    file.seek(entry["offset"])
                    (record,) = parse_records(
                        io.BytesIO(gzip.decompress(file.read(entry["length"])))
                    )
                    yield entry | _record_to_row(record)

    locations = index.select("archive", "offset", "length")
    return locations.mapInArrow(
        lambda batches: _iter_batches(fetch_records(_rows(batches)), arrow_schema),
        spark_schema,
    )


def _record_to_row(record: Record) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = split_http(record.block) if is_http else ({}, record.block)
    row = _extract_index_fields(headers) | {"refers_to": headers.get("warc-refers-to")}
    if row["record_type"] != "revisit":
        return row | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": payload_digest(payload),
        }
    size = http_headers.get("content-length", "")
    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
    return row | {
        "payload_bytes": int(size) if size.isdecimal() else None,
        "payload_digest": digest or None,
    }


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _MAX_BATCH_ROWS):
            yield from batch.slice(start, _MAX_BATCH_ROWS).to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Yield record batches bounded by both row count and payload size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b""))
        if len(buffer) == _MAX_BATCH_ROWS or buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _open_file(uri: str) -> io.BufferedReader:
    filesystem, path = fs.FileSystem.from_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)


def _create_file(uri: str) -> AbstractContextManager[pa.NativeFile]:
    return complete_file(*fs.FileSystem.from_uri(uri))
