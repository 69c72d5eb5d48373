"""In-place compaction of the small files produced by daily loads.

Each load adds a file to every month partition it touches, so reading one month soon requires opening hundreds of files.
Candidates are selected from file metadata alone and large files are never read, so the cost scales with the data loaded
since the last compaction rather than the size of the store. Rows keep their ids, tables and columns, and the journal,
quarantine and snapshots remain valid.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from estateflow.catalog import job
from estateflow.plans.ingest.journal import COMPACT, Journal, LoadTarget
from estateflow.schemas import empty_dataframe
from estateflow.sources.stores import FileStore
from estateflow.sources.tables import read_table
from estateflow.workspace import materialize

SMALL_FILE_BYTES = 8 * 2**20

_REPORT_SCHEMA = (
    "month string, batches bigint, files bigint, bytes bigint, row_count bigint"
)


def find_compaction_candidates(files: DataFrame, small_file_bytes: int) -> DataFrame:
    """Return the small files in months where they span multiple batches. After compaction they belong to one batch."""
    small_files = files.filter(col("bytes") < small_file_bytes)
    months = small_files.groupBy("month").agg(
        expr("min(batch) < max(batch) AS is_scattered")
    )
    return small_files.join(months.filter("is_scattered"), "month", "left_semi")


def compact(
    spark: SparkSession, target: LoadTarget, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Compact the small files in a ``FileStore`` and report the batches, files, bytes and rows merged per month.

    Readers see the same rows throughout. If compaction is interrupted, the next job that writes completes it.
    """
    store = target.store
    with Journal.open(spark, target) as journal:
        files = materialize(
            find_compaction_candidates(store.files(), small_file_bytes), "files"
        )
        if not files.isEmpty():
            file_stats = files.groupBy("month").agg(
                expr("count(DISTINCT batch) AS batches"),
                expr("count(*) AS files"),
                expr("sum(bytes) AS bytes"),
            )
            row_counts = (
                store.read_files(files)
                .groupBy("month")
                .agg(expr("count(*) AS row_count"))
            )
            entry = journal.new_entry(COMPACT)
            entry.record("files", files)
            entry.record("report", file_stats.join(row_counts, "month"))
            journal.commit(entry)
    report = journal.delivered(COMPACT, "report")
    return (
        empty_dataframe(spark, StructType.fromDDL(_REPORT_SCHEMA))
        if report is None
        else report
    )


@job
def compact_listing_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: FileStore | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Compact the small files in each month partition of the store in place and return a per-month report.

    Takes the same storage locations as the load jobs because it first completes any interrupted load.
    """
    listings = None if store else read_table(spark, data_dir, "listings")
    return compact(
        spark, LoadTarget.in_folder(spark, output_dir, listings, store, snapshot_dir)
    )
