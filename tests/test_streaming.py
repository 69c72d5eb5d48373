"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from estateflow.catalog import all_jobs
from estateflow.schemas import CARD_KEY, TEXT_COLUMNS
from estateflow.sources.tables import stream_table
from estateflow.streaming.ingest import LiveCutoff, PageIngest
from tests import awkward, brute_force
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    select_fields,
    stated_result,
    table_rows,
)

JOBS = all_jobs()
SOURCES = {
    "stream_ingest_pages": "page_snapshots",
    "stream_crawl_sessions": "page_snapshots",
    "stream_timeout_recovery": "page_snapshots",
    "stream_incremental_cutoff": "raw_cards",
    "stream_new_ads": "raw_cards",
    "stream_price_drops": "raw_cards",
    "stream_hourly_supply": "raw_cards",
    "stream_snapshots_to_store": "snapshot_files",
}


def expected_result(data_dir, job_name):
    if job_name == "stream_ingest_pages":
        cards = brute_force.select_initial_load_cards(
            brute_force.captured_cards(data_dir)
        )
        return [select_fields(card, *CARD_KEY, *TEXT_COLUMNS, "date") for card in cards]
    if job_name == "stream_snapshots_to_store":
        return brute_force.deduplicate_records_by_id(
            table_rows(data_dir, "snapshot_files")
        ).values()
    return stated_result(data_dir, job_name)


def append_to_inbox(inbox_dir, table_name, rows):
    table_dir = inbox_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        build_arrow_table(table_name, rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


@pytest.mark.parametrize("name", ["stream_ingest_pages", "stream_snapshots_to_store"])
def test_streams_without_reference_sql_match_brute_force_on_sample(
    spark, sample_dir, name
):
    assert_same_rows(JOBS[name](spark, sample_dir), expected_result(sample_dir, name))


def test_ids_are_stable_until_newer_capture_replaces_page(spark, tmp_path):
    ingest = PageIngest(spark, str(tmp_path / "output"))

    def build_capture(page_num, minute, *cards, timed_out=False):
        html = None if timed_out else awkward.render_page_html(cards)
        time_fields = dict(
            run_date=date(2024, 3, 1), fetched_at=datetime(2024, 3, 1, 0, minute)
        )
        return dict(
            time_fields,
            capture_id=100 * page_num + minute,
            feed="f",
            page_num=page_num,
            html=html,
        )

    def ingest_and_get_ids(*captures):
        append_to_inbox(tmp_path, "page_snapshots", captures)
        listings_df = ingest.drain(stream_table(spark, str(tmp_path), "page_snapshots"))
        return {row.title: row.id for row in listings_df.collect()}

    initial_ids = ingest_and_get_ids(
        build_capture(1, 5, {"title": "kept"}),
        build_capture(2, 5, {"title": "withdrawn"}, {"location": None}),
    )
    assert (
        initial_ids.keys() == {"kept", "withdrawn"}
        and ingest.quarantine.read().count() == 1
    )
    noop_captures = [
        build_capture(1, 5, {"title": "kept"}),
        build_capture(1, 4, {"title": "older"}),
        build_capture(1, 9, timed_out=True),
    ]
    assert ingest_and_get_ids(*noop_captures, build_capture(2, 6)) == {
        "kept": initial_ids["kept"]
    }
    assert ingest.quarantine.read().isEmpty()


def test_running_stream_updates_result_after_each_micro_batch(spark, tmp_path):
    def build_card(page_num, day):
        return dict(
            feed="f",
            run_date=date(2024, 3, 2),
            page_num=page_num,
            card_pos=0,
            location=awkward.HANOI,
            day=day,
        )

    cutoff = LiveCutoff(spark, str(tmp_path / "output"))
    append_to_inbox(tmp_path, "raw_cards", [build_card(5, "2/3/2024")])
    query = cutoff.start(
        stream_table(spark, str(tmp_path), "raw_cards"),
        processingTime="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert [row.page_num for row in cutoff.result.read().collect()] == [5]
        late_file = tmp_path / "late.parquet"
        pq.write_table(
            build_arrow_table(
                "raw_cards", [build_card(3, "1/3/2024"), build_card(1, "2/3/2024")]
            ),
            late_file,
        )
        late_file.rename(tmp_path / "raw_cards.parquet" / late_file.name)
        query.processAllAvailable()
        assert [row.page_num for row in cutoff.result.read().collect()] == [1]
    finally:
        query.stop()
