"""Tests for loads, lookups and crawl planning against each type of caller-provided store."""

from collections import Counter
from datetime import date, timedelta

import pytest

from estateflow.plans.crawl.planning import plan_next_runs
from estateflow.plans.ingest import loads, snapshots
from estateflow.sources.stores import ConnectorStore, FileStore
from estateflow.sources.versioned import VersionedTable
from tests import brute_force
from tests.awkward import FEEDS, HANOI, build_captures, render_page_html
from tests.support import (
    assert_same_rows,
    create_connector_store,
    get_executed_plan,
    get_file_mtimes,
    create_df,
    settings,
    table_rows,
    write_tables,
)


def test_lost_store_is_restored_from_snapshots_for_configured_tables_only(
    spark, tmp_path
):
    captures = build_captures(("flats", 9, 1, ["a9", "b9"]), ("houses", 9, 1, ["c9"]))
    data_dir = write_tables(tmp_path, page_snapshots=captures)
    snapshot_dir = f"{tmp_path}/snapshots"
    loads.ingest_full(spark, data_dir, data_dir)
    loaded_store, empty_store = (
        FileStore(spark, f"{tmp_path}/{name}") for name in ("store", "lost")
    )
    assert snapshots.reconcile_snapshots(
        spark, "unused", loaded_store, snapshot_dir
    ).isEmpty()
    findings_df = snapshots.reconcile_snapshots(
        spark, "unused", empty_store, snapshot_dir
    )
    assert [row.finding for row in findings_df.collect()] == ["not_stored"] * 3

    for table_names, expected_titles in [
        (["flats"], ["a", "b"]),
        (["flats", "houses"], ["c"]),
    ]:
        rebuilt_store = create_connector_store(spark, tmp_path, table_names)
        restored_df = snapshots.repair_failed_appends(
            spark, "unused", store=rebuilt_store, snapshot_dir=snapshot_dir
        )
        assert sorted(row.title for row in restored_df.collect()) == expected_titles
    assert_same_rows(rebuilt_store.read(), loaded_store.read().drop("loaded_at"))


def test_connector_store_uses_aggregate_pushdown(spark, tmp_path):
    rows = [dict(date=date(2024, 1, 2)), dict(date=None)]
    create_df(spark, "listings", rows).coalesce(1).write.parquet(f"{tmp_path}/flats")
    store = ConnectorStore(spark, "parquet", {"flats": {"path": f"{tmp_path}/flats"}})
    with settings(
        spark,
        {
            "spark.sql.sources.useV1SourceList": "",
            "spark.sql.parquet.aggregatePushdown": "true",
        },
    ):
        assert "PushedAggregation: [COUNT(*), MAX(date)]" in get_executed_plan(
            store.summary("flats")
        )
        assert store.latest_dates().collect() == [("flats", 2, date(2024, 1, 2))]


def expected_plan(data_dir):
    run_date = max(
        row["run_date"] for row in table_rows(data_dir, "page_snapshots")
    ) + timedelta(1)
    stored_listings = (
        table_rows(data_dir, "listings") + brute_force.load_all_feeds(data_dir)[0]
    )
    run_page_totals = sorted(brute_force.get_page_totals(data_dir).items())
    pages_by_feed = {
        feed: total_pages
        for (feed, _), total_pages in run_page_totals
        if total_pages is not None
    }
    for row in table_rows(data_dir, "feeds"):
        counts_by_date, total_pages = Counter(
            listing["date"]
            for listing in stored_listings
            if listing["feed"] == row["feed"]
        ), pages_by_feed.get(row["feed"])
        max_date = max(filter(None, counts_by_date), default=None)
        peak_rows = max(counts_by_date[run_date - timedelta(n)] for n in range(1, 29))
        daily_pages = peak_rows // 20 + 2
        yield dict(
            feed=row["feed"],
            run_date=run_date,
            max_date=max_date,
            is_initial=max_date is None,
            landing_url=row["url_template"].replace("/p{}", ""),
            total_pages=total_pages,
            peak_rows=peak_rows,
            expected_pages=(
                total_pages
                if max_date is None
                else (
                    daily_pages
                    if total_pages is None
                    else min(daily_pages, total_pages)
                )
            ),
        )


def test_crawl_plan_is_derived_from_loaded_store(spark, data_dir):
    assert_same_rows(plan_next_runs(spark, data_dir), expected_plan(data_dir))


def test_replanning_overwrites_plan_without_modifying_store(spark, tmp_path):
    run_date = date(2024, 3, 29)
    store = FileStore(spark, f"{tmp_path}/store")
    landing_page = dict(
        build_captures(("flats", 9, 0, None))[0], html=render_page_html(labels=["4"])
    )
    data_dir = write_tables(tmp_path, feeds=FEEDS[1:2], page_snapshots=[landing_page])
    for counts_by_days_ago, expected_pages in [
        ({0: 99, 28: 20, 29: 99}, 3),
        ({1: 60}, 4),
    ]:
        rows = [
            dict(feed="flats", date=run_date - timedelta(days))
            for days in Counter(counts_by_days_ago).elements()
        ]
        store.write(create_df(spark, "listings", rows))
        mtimes = get_file_mtimes(store.path)
        plan_next_runs(spark, data_dir, f"{tmp_path}/output", store, run_date=run_date)
        plan_df = VersionedTable(
            spark, f"{tmp_path}/output/crawl_plans/2024-03-29"
        ).read()
        assert [row.expected_pages for row in plan_df.collect()] == [
            expected_pages
        ] and get_file_mtimes(store.path) == mtimes
