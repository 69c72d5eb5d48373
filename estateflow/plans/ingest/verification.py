"""Verify that every listing accepted by a load is still in its snapshot and appears exactly once in the store.

Files can be deleted manually, backups restored twice, and database writes lost. Comparing the store with the snapshots
misses rows lost from both, so each is reconciled against the journal. Cost scales with the requested run dates: only
their journal entries and snapshots are read and, for a ``FileStore``, only the ids in the months they appended to.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from estateflow.catalog import job
from estateflow.plans.ingest.journal import Journal, LoadTarget
from estateflow.schemas import RUN_KEY
from estateflow.sources.snapshots import parse_snapshots, read_snapshots
from estateflow.sources.stores import ConnectorStore, FileStore
from estateflow.workspace import materialize

_AUDIT_AGGREGATES = {
    "listings": "count(*)",
    "lost": "count_if(copies IS NULL)",
    "repeated": "sum(copies - 1)",
    "unsaved": "count_if(is_saved IS NULL AND NOT is_released)",
}


def audit_runs(journal: Journal, run_dates: Sequence[datetime.date]) -> DataFrame:
    """Return one row per loaded run in ``run_dates``, with its ``status`` and ``listings`` count. Read-only.

    ``lost`` counts listings missing from the store, ``unsaved`` those with no valid record in the day's snapshots, and
    ``repeated`` the extra store rows with duplicate ids. A run is 'pending' until its load completes, and then
    'damaged' or 'intact'. Listings released from quarantine are included but do not require a snapshot.
    """
    store = journal.target.store
    expected = materialize(_get_expected_listings(journal, run_dates), "expected")
    store_records = (
        store.find(expected)
        if isinstance(store, FileStore)
        else store.read().join(expected, "id", "left_semi")
    )
    snapshot_records = parse_snapshots(
        read_snapshots(journal.spark, journal.target.snapshot_dir, run_dates)
    ).filter("id IS NOT NULL")
    counts = (
        expected.join(
            store_records.groupBy("id").agg(count("*").alias("copies")), "id", "left"
        )
        .join(
            snapshot_records.select("id").distinct().withColumn("is_saved", lit(True)),
            "id",
            "left",
        )
        .groupBy(*RUN_KEY)
        .agg(
            *(
                expr(agg_expr).alias(name)
                for name, agg_expr in _AUDIT_AGGREGATES.items()
            )
        )
    )
    pending_entry = journal.unfinished()
    status = (
        when(col("entry") == lit(pending_entry and pending_entry.number), "pending")
        .when(expr("lost + repeated + unsaved > 0"), "damaged")
        .otherwise("intact")
    )
    runs = (
        journal.runs(run_dates)
        .join(counts, list(RUN_KEY), "left")
        .fillna(0, list(_AUDIT_AGGREGATES))
    )
    return runs.select(*RUN_KEY, status.alias("status"), *_AUDIT_AGGREGATES)


def _get_expected_listings(
    journal: Journal, run_dates: Sequence[datetime.date]
) -> DataFrame:
    loaded = (
        journal.origins(run_dates)
        .filter("outcome = 'kept'")
        .withColumn("is_released", lit(False))
    )
    released = (
        journal.quarantine.read()
        .filter(col("run_date").isin(*run_dates))
        .filter("status = 'released'")
    )
    # A reload records a released listing under its run, so it may appear on both sides of the union.
    combined = loaded.unionByName(
        released.withColumn("is_released", lit(True)), allowMissingColumns=True
    )
    return combined.groupBy(*RUN_KEY, "id").agg(
        expr("max(date) AS date"), expr("bool_or(is_released) AS is_released")
    )


@job
def audit_loaded_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: FileStore | ConnectorStore | None = None,
    snapshot_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Reconcile the store and snapshots against the journal, counting missing and duplicate listings per run.

    Takes the same locations as the load jobs. Audits ``run_date`` if given, otherwise every date still in the journal.
    """
    journal = Journal(
        spark, LoadTarget.in_folder(spark, output_dir, None, store, snapshot_dir)
    )
    return audit_runs(journal, [run_date] if run_date else journal.days())
