"""Tests for auditing the store and snapshots against the load journal."""

from datetime import date

from estateflow.plans.ingest.loads import ingest_all_feeds, ingest_full
from estateflow.plans.ingest.repairs import release_quarantined_cards
from estateflow.plans.ingest.verification import audit_loaded_runs
from estateflow.sources.snapshots import read_snapshots
from estateflow.sources.stores import ConnectorStore, FileStore
from tests.awkward import FEEDS, build_captures
from tests.support import (
    create_connector_store,
    get_file_mtimes,
    corrupt_files,
    stopping_at,
    write_tables,
)

MARCH_10 = date(2024, 3, 10)


def run_audit(spark, **job_kwargs):
    return sorted(
        (row.feed, row.run_date.day, *row[2:])
        for row in audit_loaded_runs(spark, "", **job_kwargs).collect()
    )


def test_audit_attributes_each_discrepancy_to_its_run(spark, tmp_path):
    fetches = [("flats", 9, 1, ["a9", "b9"]), ("flats", 10, 1, ["c10", "d?", "e10"])]
    fetches += [("houses", 9, 1, ["f9"]), ("houses", 10, 1, ["g1"])]
    data_dir = write_tables(
        tmp_path, feeds=FEEDS[1:3], page_snapshots=build_captures(*fetches)
    )
    assert [
        row.status
        for row in release_quarantined_cards(spark, data_dir, data_dir).collect()
    ] == ["released"]

    store = FileStore(spark, f"{tmp_path}/store")
    store.exchange(
        store.read().filter("title = 'd'"),
        store.read_whole().filter("title = 'a'"),
        "accident",
    )
    corrupt_files(tmp_path.glob("snapshots/houses 2024-03-09/*.csv"))
    mtimes_before = get_file_mtimes(tmp_path)
    assert run_audit(spark, store=store) == [
        ("flats", 9, "damaged", 2, 0, 1, 0),
        ("flats", 10, "damaged", 3, 1, 0, 0),
        ("houses", 9, "damaged", 1, 0, 0, 1),
        ("houses", 10, "intact", 0, 0, 0, 0),
    ]
    assert get_file_mtimes(tmp_path) == mtimes_before

    corrupt_files(tmp_path.glob("store/_loads/days/2024-03-09/*/*/part-*"))
    assert [row[:2] for row in run_audit(spark, store=store, run_date=MARCH_10)] == [
        ("flats", 10),
        ("houses", 10),
    ]
    snapshot_dirs = {
        row.path.split("/")[0]
        for row in read_snapshots(spark, f"{tmp_path}/snapshots", [MARCH_10]).collect()
    }
    assert snapshot_dirs == {"flats 2024-03-10", "houses 2024-03-10"}


def test_runs_stay_pending_until_interrupted_load_completes(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        page_snapshots=build_captures(("flats", 9, 1, ["a9", "b?"])),
        feeds=FEEDS[1:2],
    )
    job_kwargs = dict(
        store=create_connector_store(spark, tmp_path, ["flats"]),
        snapshot_dir=f"{tmp_path}/snapshots",
    )
    with stopping_at(ConnectorStore, "append"):
        ingest_full(spark, data_dir, **job_kwargs)
    assert run_audit(spark, **job_kwargs) == [("flats", 9, "pending", 2, 2, 0, 0)]
    ingest_all_feeds(spark, data_dir, **job_kwargs)
    assert run_audit(spark, **job_kwargs) == [("flats", 9, "intact", 2, 0, 0, 0)]
