"""Tests for streaming a snapshot directory through a log of the files discovered by Spark tasks."""

import pyarrow.parquet as pq

from estateflow.schemas import SNAPSHOT_RECORD_SCHEMA
from estateflow.sources.snapshots import stream_snapshots
from estateflow.streaming.ingest import SnapshotMerge, stream_snapshots_to_store


def write_incoming_files(directory, *filenames):
    """Write synthetic snapshot files, each with one listing (its id is the filename) and one malformed record."""
    (run_dir := directory / "snapshots" / "flats 2024-03-01").mkdir(
        parents=True, exist_ok=True
    )
    for name in filenames:
        (run_dir / name).write_text(
            f"{','.join(SNAPSHOT_RECORD_SCHEMA.names)}\nt,,,,,,,2024-03-01,{name}\ndamaged\n"
        )


def ingest_and_get_ids(spark, data_dir, output_dir):
    return sorted(
        row.id
        for row in stream_snapshots_to_store(spark, data_dir, str(output_dir)).collect()
    )


def test_reads_each_file_once_without_checkpointing_filenames(
    spark, empty_dir, tmp_path
):
    write_incoming_files(
        tmp_path, "a.csv", ".hidden.csv", "_note.csv", "b.csv._COPYING_"
    )
    assert ingest_and_get_ids(spark, empty_dir, tmp_path) == ["a.csv"]
    write_incoming_files(tmp_path, "b.csv")
    assert ingest_and_get_ids(spark, empty_dir, tmp_path) == ["a.csv", "b.csv"]
    assert SnapshotMerge(spark, str(tmp_path)).quarantine.read().count() == 2
    source_logs = [
        path.read_text() for path in tmp_path.glob("*_progress/sources/0/[0-9]*")
    ]
    assert len(source_logs) == 2 and not any(".csv" in text for text in source_logs)
    assert len(pq.read_table(tmp_path / "arrived_files")) == 2


def test_resumes_from_checkpoint_created_without_file_log(spark, empty_dir, tmp_path):
    write_incoming_files(tmp_path, "a.csv")
    merge = SnapshotMerge(spark, str(tmp_path))
    merge.drain(stream_snapshots(spark, f"{tmp_path}/snapshots"))
    write_incoming_files(tmp_path, "b.csv")
    assert ingest_and_get_ids(spark, empty_dir, tmp_path) == ["a.csv", "b.csv"]
    assert merge.quarantine.read().count() == 2
