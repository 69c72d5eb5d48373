"""Round-trip tests for WARC archives. The pages and corrupt archives are synthetic test data."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark import TaskContext

from estateflow.llm.warc import (
    normalise_archives,
    extract_page_id,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.support import LONG_TEXT

PAGES_SCHEMA = "page_id bigint, url string, html string"


def test_pages_round_trip_with_deduplicated_payloads(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    pages = [
        (3, warc_like_html, -1),
        (-1, warc_like_html, None),
        (-1, warc_like_html, None),
        (4, None, None),
        (5, "", 4),
        (6, LONG_TEXT, None),
    ]
    pages.append((None, warc_like_html, None))
    pages_df = spark.createDataFrame(
        [
            (page_id, html and "http://a.example/é\r\nX: y", html)
            for page_id, html, _ in pages
        ],
        PAGES_SCHEMA,
    )
    archive_dir = f"{tmp_path}/whole 100%"
    normalised_dir = f"{tmp_path}/members"
    archives_df = write_archives(
        pages_df.selectExpr("*", "'x' AS digest", "'x' AS refers_to"), archive_dir
    )
    assert (
        normalise_archives(archives_df, normalised_dir)
        .filter("error IS NOT NULL")
        .isEmpty()
    )

    def build_expected_record(page_id, html, original_id):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            page_id,
            "revisit" if original_id else "response",
            original_id,
            None if original_id else payload,
            len(payload),
            digest,
        )

    records_df = read_records(read_index(spark, normalised_dir), normalised_dir).select(
        extract_page_id("record_id"),
        "record_type",
        extract_page_id("refers_to"),
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert sorted(map(tuple, records_df.collect()), key=str) == sorted(
        (build_expected_record(*page) for page in pages), key=str
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_small_payloads_skip_deduplication_and_task_retries_are_idempotent(
    spark, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost, as made up for the test")

    pages_df = spark.createDataFrame(
        [
            (page_id, None, html)
            for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
        PAGES_SCHEMA,
    )
    write_archives(
        pages_df.coalesce(1).mapInArrow(fail_first_attempt, PAGES_SCHEMA),
        f"{tmp_path}/whole",
        min_revisit_bytes=3,
    )
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("whole/*.warc.gz")
    )
    assert (
        content.count(b"WARC-Type: response"),
        content.count(b"WARC-Type: revisit"),
    ) == (3, 1)


def test_normalises_external_archives_to_one_gzip_member_per_record(spark, tmp_path):
    record_template = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:%d\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
    records = [record_template % i for i in range(3)]
    stream = b"".join(records)
    archives = {
        "whole.warc.gz": (gzip.compress(stream), 3, False),
        "split.warc.gz": (
            gzip.compress(stream[:50]) + gzip.compress(stream[50:]),
            3,
            False,
        ),
        "plain.warc": (stream, 3, False),
        "empty.warc": (b"", 0, False),
        "short.warc.gz": (gzip.compress(stream[:-6]), 2, True),
        "junk.warc": (records[0] + b"junk", 1, True),
    }
    for name, (content, _, _) in archives.items():
        (tmp_path / name).write_bytes(content)
    paths = [
        ((tmp_path / name).as_uri(),) for name in [*archives, *archives, "absent.warc"]
    ]
    normalised_dir = tmp_path / "members"
    report = normalise_archives(
        spark.createDataFrame([*paths, (None,)], "path string"), str(normalised_dir)
    ).collect()
    index = read_index(spark, str(normalised_dir)).orderBy("offset").collect()

    assert len(report) == len(archives) + 1
    for row in report:
        _, n_records, expects_error = archives.get(
            row.path.rpartition("/")[2], (None, 0, True)
        )
        assert (row.records, row.error is not None) == (n_records, expects_error)
        content = (normalised_dir / row.archive).read_bytes()
        entries = [entry for entry in index if entry.archive == row.archive]
        assert [
            zlib.decompress(content[entry.offset :][: entry.length], 31)
            for entry in entries
        ] == records[:n_records]
        assert [entry.target_uri for entry in entries] == [
            f"urn:{i}" for i in range(n_records)
        ]
        assert len(content) == sum(entry.length for entry in entries)
