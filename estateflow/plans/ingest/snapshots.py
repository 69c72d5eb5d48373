"""Jobs that validate CSV snapshots and use them to reconcile and repair the store."""

from pyspark.sql import DataFrame, SparkSession

from estateflow.catalog import job
from estateflow.operators.joins import join_summary
from estateflow.plans.ingest.journal import LOAD, RESTORE, Journal, LoadTarget
from estateflow.schemas import CONTENT_COLUMNS, RUN_KEY, TEXT_COLUMNS
from estateflow.sources.snapshots import (
    get_accepted_records,
    unpack_snapshots,
    parse_snapshots,
    read_snapshots,
    get_rejected_records,
    with_run_key,
)
from estateflow.sources.stores import ConnectorStore, FileStore
from estateflow.sources.tables import read_table
from estateflow.sources.versioned import publish_table
from estateflow.workspace import materialize, new_folder

RESTORED_COLUMNS = ("id", *RUN_KEY, *TEXT_COLUMNS, "date")


def validate_snapshots(files: DataFrame, work_dir: str) -> DataFrame:
    """Parse snapshot files once, quarantine the corrupt records, and return all records."""
    records = materialize(parse_snapshots(files), "records")
    publish_table(get_rejected_records(records), work_dir, "damaged_records")
    return records


@job
def read_csv_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived snapshots to files and read every record, flagging the corrupt ones."""
    work_dir = output_dir or new_folder(spark, "snapshots")
    unpack_snapshots(
        read_table(spark, data_dir, "snapshot_files"), f"{work_dir}/snapshots"
    )
    return validate_snapshots(
        read_snapshots(spark, f"{work_dir}/snapshots"), work_dir
    ).drop("record")


def repair_store(
    files: DataFrame, target: LoadTarget, report_dir: str | None = None
) -> DataFrame:
    """Append and return the valid snapshot records whose ids are missing from the store. Idempotent.

    Any interrupted load or repair is completed first, and its rows are also returned. Corrupt records are written to
    ``report_dir``, which defaults to the target's work directory.
    """
    with Journal.open(files.sparkSession, target) as journal:
        records = get_accepted_records(
            validate_snapshots(files, report_dir or target.work_dir)
        )
        missing = records.join(target.store.read().select("id"), "id", "left_anti")
        metadata_exprs = (
            "CAST(run_date AS TIMESTAMP_NTZ) AS loaded_at",
            "feed AS table_name",
        )
        journal.append(RESTORE, missing.selectExpr(*RESTORED_COLUMNS, *metadata_exprs))
    restored = journal.appended(RESTORE).select(*RESTORED_COLUMNS)
    resumed = journal.appended(LOAD)
    return (
        restored
        if resumed is None
        else restored.unionByName(resumed.select(*RESTORED_COLUMNS))
    )


def _read_snapshot_files(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None
) -> DataFrame:
    return (
        read_snapshots(spark, snapshot_dir)
        if snapshot_dir
        else read_table(spark, data_dir, "snapshot_files")
    )


@job
def repair_failed_appends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: FileStore | ConnectorStore | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Restore snapshot rows that an interrupted load never appended to the store, keeping their original ids.

    Reads snapshots from ``snapshot_dir`` if given, otherwise from the archive.
    """
    listings = None if store else read_table(spark, data_dir, "listings")
    target = LoadTarget.in_folder(spark, output_dir, listings, store, snapshot_dir)
    return repair_store(
        _read_snapshot_files(spark, data_dir, snapshot_dir), target, output_dir
    )


def compare_with_store(files: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per mismatched id: 'not_stored', 'not_in_snapshot', or 'differs' with the differing columns.

    A listing is only expected in a snapshot if at least one file from its run still exists. Older snapshots were
    written with leading and trailing spaces trimmed, so the comparison ignores those spaces.
    """
    normalized_columns = [
        f"trim(coalesce({name}, '')) AS {name}" if name in TEXT_COLUMNS else name
        for name in CONTENT_COLUMNS
    ]
    content = f"struct({', '.join(normalized_columns)})"
    diff_exprs = ", ".join(
        f"if(saved.{name} <=> stored.{name}, NULL, '{name}')"
        for name in CONTENT_COLUMNS
    )

    snapshot_records = get_accepted_records(parse_snapshots(files)).selectExpr(
        "id", f"{content} AS saved"
    )
    snapshot_runs = (
        with_run_key(files).selectExpr(*RUN_KEY, "true AS is_expected").distinct()
    )
    store_records = listings.selectExpr(
        "id", "feed", "CAST(loaded_at AS DATE) AS run_date", f"{content} AS stored"
    )
    return (
        join_summary(store_records, snapshot_runs, RUN_KEY, "left")
        .join(snapshot_records, "id", "full")
        .selectExpr(
            "id",
            "coalesce(stored.feed, saved.feed) AS feed",
            """CASE WHEN stored IS NULL THEN 'not_stored'
                    WHEN saved IS NULL AND is_expected THEN 'not_in_snapshot'
                    WHEN saved <> stored THEN 'differs' END AS finding""",
            f"if(saved <> stored, concat_ws(',', {diff_exprs}), '') AS differing",
        )
        .filter("finding IS NOT NULL")
    )


@job
def reconcile_snapshots(
    spark: SparkSession,
    data_dir: str,
    store: FileStore | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """List every id with a mismatch between the CSV snapshots and the store.

    Defaults to comparing the archived snapshots with the ``listings`` table. Read-only.
    """
    listings = store.read() if store else read_table(spark, data_dir, "listings")
    return compare_with_store(
        _read_snapshot_files(spark, data_dir, snapshot_dir), listings
    )
