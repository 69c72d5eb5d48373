"""Tests for the load journal: discovery on restart, retention and minimal reads during daily loads."""

import shutil
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from estateflow.plans.ingest import daily, journal, loads
from estateflow.plans.ingest.late_pages import reload_late_pages
from estateflow.plans.store.compaction import compact_listing_store
from estateflow.schemas import LISTING_COLUMNS
from estateflow.sources.stores import FileStore
from tests.awkward import FEEDS, HANOI, build_captures
from tests.brute_force import read_snapshot_listings
from tests.support import (
    assert_same_rows,
    create_connector_store,
    get_file_mtimes,
    create_df,
    create_journal,
    corrupt_files,
    stopping_at,
    write_tables,
)

NINTH, TENTH = date(2024, 3, 9), date(2024, 3, 10)
FETCHES = [
    ("flats", 9, 1, ["a9", "b9"]),
    ("flats", 10, 1, ["c10", "d?", "e9"]),
    ("houses", 10, 1, ["f1"]),
]


def tables(directory, *fetches, **extra_tables):
    return write_tables(
        directory,
        feeds=FEEDS[1:3],
        page_snapshots=build_captures(*fetches),
        **extra_tables,
    )


def load_and_get_ledger(spark, data_dir, day, **targets):
    """Load one day and return its ledger rows without the date columns."""
    rows = daily.load_run_day(spark, data_dir, run_date=day, **targets).collect()
    return sorted((row.feed, *row[2:-1]) for row in rows if row.run_date == day)


@pytest.mark.parametrize(
    "job",
    [
        loads.ingest_all_feeds,
        loads.ingest_full,
        loads.ingest_incremental,
        loads.load_card_batches,
        partial(daily.load_run_day, run_date=NINTH),
    ],
)
def test_retry_resumes_load_given_only_store_and_snapshot_dir(spark, tmp_path, job):
    card = dict(
        feed="flats", run_date=NINTH, page_num=1, location=HANOI, day="9/3/2024"
    )
    data_dir = tables(
        tmp_path,
        FETCHES[0],
        raw_cards=[dict(card, card_pos=pos, title="ab"[pos]) for pos in (0, 1)],
    )
    store = FileStore(spark, f"{tmp_path}/store")
    snapshot_dir = f"{tmp_path}/snapshots"
    with stopping_at(FileStore, "append"):
        job(spark, data_dir, store=store, snapshot_dir=snapshot_dir)
    snapshot_rows = read_snapshot_listings(snapshot_dir)
    assert len(snapshot_rows) == 2 and store.read().isEmpty()

    assert job(spark, data_dir, store=store, snapshot_dir=snapshot_dir).count() == 2
    assert_same_rows(store.read().select(*LISTING_COLUMNS), snapshot_rows)


def test_load_is_resumable_and_idempotent_given_only_store(spark, tmp_path):
    data_dir = tables(tmp_path, FETCHES[0])
    store = FileStore(spark, f"{tmp_path}/store")
    with stopping_at(FileStore, "append"):
        loads.ingest_full(spark, data_dir, store=store)
    assert [
        loads.ingest_full(spark, data_dir, store=store).count() for _ in range(2)
    ] == [2, 0]
    assert store.read().count() == 2


def test_store_persists_snapshot_dir_across_restarts(spark, tmp_path):
    data_dir = tables(tmp_path, FETCHES[0])
    store = FileStore(spark, f"{tmp_path}/store")
    snapshot_dir = f"{tmp_path}/bản sao 100%"
    with stopping_at(journal, "write_snapshots"):
        loads.ingest_full(spark, data_dir, store=store, snapshot_dir=snapshot_dir)
    assert [
        loads.ingest_full(spark, data_dir, store=store).count() for _ in range(2)
    ] == [2, 0]
    assert_same_rows(
        store.read().select(*LISTING_COLUMNS), read_snapshot_listings(snapshot_dir)
    )


def test_rerun_loads_late_arriving_feeds_then_is_noop(spark, tmp_path):
    targets = dict(
        store=FileStore(spark, f"{tmp_path}/out/store"),
        snapshot_dir=f"{tmp_path}/out/snapshots",
    )
    no_run = ("no_run", 0, 0, 0, 0, 0)
    flats = ("first", 3, 0, 0, 3, 3)
    houses = ("first", 1, 0, 0, 1, 1)
    assert load_and_get_ledger(spark, tables(tmp_path), TENTH, **targets) == [
        ("flats", *no_run),
        ("houses", *no_run),
    ]
    assert load_and_get_ledger(
        spark, tables(tmp_path, FETCHES[1]), TENTH, **targets
    ) == [("flats", *flats), ("houses", *no_run)]
    assert load_and_get_ledger(
        spark, tables(tmp_path, *FETCHES[1:]), TENTH, **targets
    ) == [("flats", *flats), ("houses", *houses)]

    mtimes = get_file_mtimes(tmp_path / "out")
    assert load_and_get_ledger(spark, str(tmp_path), TENTH, **targets) == [
        ("flats", *flats),
        ("houses", *houses),
    ]
    assert get_file_mtimes(tmp_path / "out") == mtimes


def test_scheduled_load_defaults_to_today(spark, tmp_path):
    start_date = date.today()
    ledger_rows = (
        daily.load_run_day(spark, tables(tmp_path, *FETCHES))
        .select("run_date", "mode")
        .distinct()
        .collect()
    )
    assert ledger_rows in ([(start_date, "no_run")], [(date.today(), "no_run")])


def test_ledger_counts_cards_of_rejected_run_as_cut_off_until_loaded(spark, tmp_path):
    data_dir = tables(tmp_path, *FETCHES)
    snapshot_dir = f"{tmp_path}/snapshots"
    Path(snapshot_dir, "flats 2024-03-10").mkdir(parents=True)
    for table_names, house_counts in [
        (["flats"], (1, 0, 1, 0, 0)),
        (["flats", "houses"], (1, 0, 0, 1, 1)),
    ]:
        rows = load_and_get_ledger(
            spark,
            data_dir,
            TENTH,
            store=create_connector_store(spark, tmp_path, table_names),
            snapshot_dir=snapshot_dir,
        )
        assert rows == [
            ("flats", "first", 3, 0, 3, 0, 0),
            ("houses", "first", *house_counts),
        ]


def test_second_day_does_not_read_store_history_or_previous_journal_entries(
    spark, tmp_path
):
    data_dir = tables(
        tmp_path,
        *FETCHES,
        listings=[dict(id="old", feed="flats", date=date(2024, 1, 1))],
    )
    load_and_get_ledger(spark, data_dir, NINTH, output_dir=data_dir)
    corrupt_files([tmp_path / "listings.parquet"])
    corrupt_files(tmp_path.glob("store/batch=*/*/part-*"))
    corrupt_files(tmp_path.glob("store/_loads/days/2024-03-09/*/*/part-*"))
    expected = [("flats", "later", 3, 1, 1, 1, 4), ("houses", "first", 1, 0, 0, 1, 1)]
    assert load_and_get_ledger(spark, data_dir, TENTH, output_dir=data_dir) == expected


def test_totals_exclude_removed_batch(spark, tmp_path):
    data_dir = tables(tmp_path, *FETCHES)
    load_and_get_ledger(spark, data_dir, NINTH, output_dir=data_dir)
    shutil.move(next(tmp_path.glob("store/batch=*")), tmp_path / "withdrawn")
    assert load_and_get_ledger(spark, data_dir, TENTH, output_dir=data_dir)[0] == (
        "flats",
        "first",
        3,
        0,
        0,
        3,
        3,
    )


def test_retention_cleanup_leaves_no_listing_text_in_journal_and_loads_still_work(
    spark, tmp_path
):
    data_dir = tables(tmp_path, *FETCHES)
    with stopping_at(FileStore, "append"):
        daily.load_captured_days(spark, data_dir, data_dir)
    assert create_journal(spark, tmp_path).expired(TENTH, retention_days=1) == []
    ledger_rows = daily.load_captured_days(spark, data_dir, data_dir).collect()

    expired_dirs = [
        Path(directory)
        for directory in create_journal(spark, tmp_path).expired(
            TENTH, retention_days=0
        )
    ]
    assert [path.name for path in expired_dirs if path.parent.name != "_replaced"] == [
        "2024-03-09",
        "tables",
    ]
    for i, path in enumerate(expired_dirs):
        shutil.move(path, tmp_path / f"expired {i}")
    retained_files = [
        path
        for name in ("journal", "days")
        for path in (tmp_path / "store/_loads" / name).rglob("part-*")
    ]
    assert retained_files and not any(
        "title" in pq.read_schema(path).names for path in retained_files
    )

    assert sorted(
        daily.load_captured_days(spark, data_dir, data_dir).collect()
    ) == sorted(ledger_rows)
    assert reload_late_pages(
        spark, tables(tmp_path, *FETCHES, ("flats", 9, 2, ["g9"])), data_dir
    ).isEmpty()
    assert FileStore(spark, f"{tmp_path}/store").read().count() == 4


def test_compaction_inputs_and_orphaned_staging_dirs_expire(spark, tmp_path):
    store = FileStore(spark, f"{tmp_path}/store")
    for name in "ab":
        store.write(
            create_df(spark, "listings", [dict(id=name, feed="flats", date=NINTH)]),
            name,
        )
    compact_listing_store(spark, "unused", store=store)
    orphaned_dir = tmp_path / "store/_staging-0"
    orphaned_dir.mkdir()
    assert str(orphaned_dir) not in create_journal(spark, tmp_path).expired(
        retention_days=1
    )

    expired_dirs = [
        Path(directory)
        for directory in create_journal(spark, tmp_path).expired(
            date.today() + timedelta(2), 1
        )
    ]
    assert {"batch=a", "batch=b", orphaned_dir.name} <= {
        path.name for path in expired_dirs
    }
    corrupt_files(
        path for directory in expired_dirs for path in directory.rglob("part-*")
    )
    assert sorted(row.id for row in store.read().collect()) == ["a", "b"]
