"""Tests for Python worker memory usage when processing pages and listings. All pages are synthetic."""

import datetime
import tracemalloc

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StringType

from estateflow.catalog import all_jobs
from estateflow.operators.extraction import read_documents
from estateflow.operators.listings import merge_latest_dates
from estateflow.operators.markup import Field, RecordReader, Selector
from estateflow.plans.ingest import journal
from estateflow.sources.footers import read_row_group_totals
from tests.awkward import FEEDS, build_captures
from tests.support import settings, stopping_at, write_tables

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_parsed_records_are_freed_every_few_pages(spark):
    def make_reader():
        class Record(str):
            alive = 0

            def __del__(self):
                Record.alive -= 1

        def read_page(page):
            Record.alive += 1
            return [Record(Record.alive)]

        return read_page

    pages_df = spark.range(0, 200, 1, 1).selectExpr(
        "id", "if(id % 50 = 49, NULL, repeat('x', 100000)) AS html"
    )
    with settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        records_by_page = dict(
            read_documents(pages_df, make_reader, StringType()).collect()
        )
        assert spark.conf.get(MAX_BATCH_BYTES_KEY) == "64m"
    assert [page_id for page_id in range(200) if records_by_page[page_id] is None] == [
        49,
        99,
        149,
        199,
    ]
    assert max(int(records[0]) for records in records_by_page.values() if records) <= 15


@pytest.mark.parametrize(
    "name", ["load_captured_days", "ingest_all_feeds", "quarantine_cards"]
)
def test_jobs_limit_arrow_batch_size_when_reading_pages(spark, tmp_path, name):
    data_dir = write_tables(
        tmp_path,
        feeds=FEEDS,
        page_snapshots=build_captures(("flats", 9, 1, ["a9", "b99"])),
    )
    with settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        assert all_jobs()[name](spark, data_dir).collect()
        assert int(spark.conf.get(MAX_BATCH_BYTES_KEY).rstrip("b")) <= 2**21


def test_multi_feed_row_group_is_counted_in_batches(spark, tmp_path):
    early_date = datetime.date(2024, 3, 1)
    late_date = datetime.date(2024, 3, 9)
    feeds = ["flats"] * 200_000 + ["houses"] * 100_000 + [None]
    dates = [late_date] + [early_date] * 199_999 + [None] * 100_000 + [early_date]
    pq.write_table(
        pa.table({"feed": feeds, "date": dates}),
        tmp_path / "part.parquet",
        row_group_size=len(feeds),
    )
    partial_totals_df = read_row_group_totals(
        spark.sql("SELECT 'part.parquet' AS path"), str(tmp_path)
    )
    assert set(merge_latest_dates(partial_totals_df).collect()) == {
        ("flats", 200_000, late_date),
        ("houses", 100_000, None),
        (None, 1, early_date),
    }
    assert max(row.stored_rows for row in partial_totals_df.collect()) <= 50_000


def test_restart_writes_snapshots_in_small_batches_before_reading_pages(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        feeds=FEEDS,
        page_snapshots=build_captures(("flats", 9, 1, ["a9", "b99"])),
    )
    with stopping_at(journal, "write_snapshots"):
        all_jobs()["ingest_all_feeds"](spark, data_dir, f"{tmp_path}/out")
    with settings(spark, {MAX_BATCH_BYTES_KEY: "64m"}):
        spark.conf.unset(MAX_BATCH_BYTES_KEY)
        with journal.Journal.open(
            spark, journal.LoadTarget.in_folder(spark, f"{tmp_path}/out")
        ):
            assert len(list(tmp_path.glob("out/snapshots/*/*.csv"))) == 1
        assert int(spark.conf.get(MAX_BATCH_BYTES_KEY).rstrip("b")) <= 2**21


@pytest.mark.parametrize(
    "markup",
    ["<script>{}</script>", "<style>{}</style>", "<!--{}-->", '<img src="data:{}">'],
)
def test_reader_does_not_retain_large_markup_from_previous_pages(markup):
    reader = RecordReader(Selector("li"), [Field()])
    tracemalloc.start()
    try:
        for page_id in map(str, range(200)):
            assert reader(
                markup.format(page_id + "x" * 100_000) + f"<li>{page_id}</li>"
            ) == [(page_id,)]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * 2**20
