"""Tests for concurrent jobs on one store, e.g. when a scheduler retries a job that is still running."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from estateflow.plans.ingest.journal import (
    Journal,
    LoadTarget,
    ConcurrentModificationError,
)
from estateflow.plans.ingest.loads import backfill_missed_days, ingest_all_feeds
from estateflow.plans.ingest.snapshots import repair_failed_appends, repair_store
from estateflow.schemas import LISTING_COLUMNS
from estateflow.sources.filesystem import claim, get_claim_owner, move_first
from estateflow.sources.snapshots import read_snapshots
from estateflow.sources.stores import FileStore
from tests.awkward import FEEDS, HANOI, build_captures
from tests.brute_force import read_snapshot_listings
from tests.support import assert_same_rows, overtaken_at, stopping_at, write_tables


@pytest.fixture
def data_dir(tmp_path):
    card = dict(
        feed="flats",
        run_date=date(2024, 3, 9),
        page_num=1,
        card_pos=0,
        location=HANOI,
        day="9/3/2024",
    )
    captures = build_captures(("flats", 9, 1, ["a9", "b9"]))
    return write_tables(
        tmp_path,
        feeds=FEEDS[1:3],
        page_snapshots=captures,
        raw_cards=[dict(card, title="a")],
    )


def assert_loaded_once(spark, base_dir):
    snapshot_rows = read_snapshot_listings(f"{base_dir}/snapshots")
    assert len(snapshot_rows) == 2
    assert_same_rows(
        FileStore(spark, f"{base_dir}/store").read().select(*LISTING_COLUMNS),
        snapshot_rows,
    )


def test_concurrent_loads_of_same_run_commit_once(spark, data_dir):
    with overtaken_at(
        Journal, "commit", lambda: ingest_all_feeds(spark, data_dir, data_dir)
    ):
        with pytest.raises(ConcurrentModificationError):
            ingest_all_feeds(spark, data_dir, data_dir)
    assert_loaded_once(spark, data_dir)
    assert ingest_all_feeds(spark, data_dir, data_dir).isEmpty()


def test_retry_after_conflict_completes_interrupted_concurrent_load(spark, data_dir):
    def run_interrupted_load():
        with stopping_at(FileStore, "append"):
            ingest_all_feeds(spark, data_dir, data_dir)

    with overtaken_at(Journal, "new_entry", run_interrupted_load), pytest.raises(
        ConcurrentModificationError
    ):
        ingest_all_feeds(spark, data_dir, data_dir)
    assert ingest_all_feeds(spark, data_dir, data_dir).count() == 2
    assert_loaded_once(spark, data_dir)


def test_running_load_recovered_by_another_job_writes_no_duplicates(spark, data_dir):
    with overtaken_at(
        FileStore, "_staged", lambda: ingest_all_feeds(spark, data_dir, data_dir)
    ):
        assert ingest_all_feeds(spark, data_dir, data_dir).count() == 2
    assert_loaded_once(spark, data_dir)


def test_restart_skips_rows_already_restored_from_snapshots(spark, data_dir):
    with stopping_at(FileStore, "append"):
        ingest_all_feeds(spark, data_dir, data_dir)
    target = LoadTarget.in_folder(spark, data_dir)
    assert repair_store(read_snapshots(spark, target.snapshot_dir), target).count() == 2
    ingest_all_feeds(spark, data_dir, data_dir)
    assert_loaded_once(spark, data_dir)


def test_backfill_does_not_treat_cards_of_interrupted_load_as_missed(spark, data_dir):
    with stopping_at(FileStore, "append"):
        ingest_all_feeds(spark, data_dir, data_dir)
    assert backfill_missed_days(spark, data_dir, data_dir).isEmpty()
    assert_loaded_once(spark, data_dir)


def test_concurrent_backfills_append_once(spark, data_dir):
    with overtaken_at(
        Journal, "commit", lambda: backfill_missed_days(spark, data_dir, data_dir)
    ):
        with pytest.raises(ConcurrentModificationError):
            backfill_missed_days(spark, data_dir, data_dir)
    assert FileStore(spark, f"{data_dir}/store").read().count() == 1


def test_concurrent_repairs_restore_each_id_once(spark, data_dir):
    path_kwargs = dict(output_dir=data_dir, snapshot_dir=f"{data_dir}/snapshots")
    ingest_all_feeds(
        spark, data_dir, **path_kwargs, store=FileStore(spark, f"{data_dir}/lost")
    )
    with overtaken_at(
        Journal, "commit", lambda: repair_failed_appends(spark, data_dir, **path_kwargs)
    ):
        with pytest.raises(ConcurrentModificationError):
            repair_failed_appends(spark, data_dir, **path_kwargs)
    assert_loaded_once(spark, data_dir)


def test_exactly_one_concurrent_directory_move_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for base_dir in (tmp_path / str(i) for i in range(10)):
            for name in "abcdefgh":
                (base_dir / name / f"from {name}").mkdir(parents=True)
            futures = {
                name: pool.submit(
                    move_first, spark, f"{base_dir}/{name}", f"{base_dir}/in"
                )
                for name in "abcdefgh"
            }
            (winner,) = (name for name, future in futures.items() if future.result())
            assert [path.name for path in (base_dir / "in").iterdir()] == [
                f"from {winner}"
            ]


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    with ThreadPoolExecutor(8) as pool:
        for claim_path in (f"{tmp_path}/{i}" for i in range(10)):
            futures = {
                owner: pool.submit(claim, spark, claim_path, owner)
                for owner in "abcdefgh"
            }
            assert [owner for owner, future in futures.items() if future.result()] == [
                get_claim_owner(spark, claim_path)
            ]
