"""The scheduled daily load and the audit ledger that reconciles its card counts.

Work scales with the day's pages: the load scans neither the store's history nor journal entries for other dates.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from estateflow.catalog import job
from estateflow.operators.cutoff import Cutoff
from estateflow.plans.ingest.journal import Journal, LoadTarget
from estateflow.plans.ingest.loader import (
    extract_validated_cards,
    load_pages,
    list_run_dates,
    with_totals,
)
from estateflow.schemas import RUN_KEY
from estateflow.sources.stores import ListingStore
from estateflow.sources.tables import read_captures, read_tables
from estateflow.sources.versioned import VersionedTable
from estateflow.workspace import materialize, short_lived_tables

_LEDGER_SCHEMA = """feed string, run_date date, mode string, cards bigint, quarantined bigint, cut_off bigint, appended bigint,
             stored_rows bigint, max_date date, is_refused boolean"""


def get_ledger(spark: SparkSession, target: LoadTarget) -> VersionedTable:
    """Return the ledger table: one row per feed and date, with card counts by outcome and post-load table stats.

    ``mode`` is 'first' (initial), 'later' (incremental) or 'no_run' (no captures). Each card counts as ``quarantined``,
    ``cut_off`` or ``appended``. ``is_refused`` is set if the run's table is missing or its snapshot folder already
    exists from another load. A refused run's cards are still counted, but none is appended or written to quarantine.
    """
    return VersionedTable(
        spark, f"{target.work_dir}/ledger", StructType.fromDDL(_LEDGER_SCHEMA), RUN_KEY
    )


def load_day(
    captures: DataFrame,
    feeds: DataFrame,
    target: LoadTarget,
    run_date: datetime.date | None = None,
    lanes: int = 2,
) -> None:
    """Load the runs for ``run_date`` (default: today) and record them in the ledger.

    The load is idempotent: rerunning a date loads any late-arriving runs and changes nothing else.
    """
    spark = captures.sparkSession
    day = run_date or datetime.date.today()
    ledger = get_ledger(spark, target)
    date_filter = col("run_date") == day
    captures = captures.filter(date_filter)
    with short_lived_tables(spark):
        pending_feeds = materialize(
            _find_pending_feeds(feeds, captures, ledger.read().filter(date_filter)),
            "feeds",
        )
        (needs_upsert,) = pending_feeds.selectExpr("bool_or(is_entered)").first()
        if needs_upsert is None:
            return
        runs = load_pages(
            captures, target, pending_feeds, cutoff=Cutoff(lanes)
        ).runs.filter(date_filter)
        # Read from the journal, since an earlier attempt may have loaded a run but stopped before updating the ledger.
        journal = Journal(spark, target)
        counts = _summarise_loaded_runs(journal, day)
        if not (refused := runs.filter("is_refused")).isEmpty():
            counts = counts.unionByName(
                _summarise_refused_runs(
                    refused.join(counts, "feed", "left_anti"), captures
                )
            )
        entries = (
            with_totals(pending_feeds, target.store, journal.totals())
            .join(counts, "feed", "left")
            .fillna({"cards": 0, "quarantined": 0, "appended": 0, "is_refused": False})
            .withColumn(
                "mode",
                expr(
                    "if(is_initial IS NULL, 'no_run', if(is_initial, 'first', 'later'))"
                ),
            )
            .withColumns(
                {
                    "run_date": lit(day),
                    "cut_off": expr("cards - quarantined - appended"),
                }
            )
        )
        if not needs_upsert:
            ledger.merge(ledger.next_version(), entries)
        elif not (
            entries := entries.filter("NOT (is_refused AND was_refused)")
        ).isEmpty():
            ledger.upsert(ledger.next_version(), entries)


def _find_pending_feeds(
    feeds: DataFrame, captures: DataFrame, ledger_entries: DataFrame
) -> DataFrame:
    """Return feeds that have no ledger entry for the day, or have a run not yet recorded as loaded."""
    return (
        feeds.select("feed", "url_template")
        .join(captures.selectExpr("feed", "true AS has_run").distinct(), "feed", "left")
        .join(ledger_entries.select("feed", "mode", "is_refused"), "feed", "left")
        .filter("mode IS NULL OR has_run AND (mode = 'no_run' OR is_refused)")
        .selectExpr(
            "feed",
            "url_template",
            "mode IS NOT NULL AS is_entered",
            "is_refused IS TRUE AS was_refused",
        )
    )


def _summarise_loaded_runs(journal: Journal, day: datetime.date) -> DataFrame:
    outcomes = (
        journal.origins([day])
        .groupBy("feed")
        .agg(
            expr("count_if(outcome = 'rejected') AS quarantined"),
            expr("count_if(outcome = 'kept') AS appended"),
        )
    )
    runs = journal.runs([day]).selectExpr(
        "feed", "is_initial", "card_rows AS cards", "false AS is_refused"
    )
    return runs.join(outcomes, "feed", "left")


def _summarise_refused_runs(runs: DataFrame, captures: DataFrame) -> DataFrame:
    """Summarise refused runs like ``_summarise_loaded_runs``, parsing their pages here since the load skipped them."""
    counts = (
        extract_validated_cards(captures, runs)
        .groupBy("feed")
        .agg(
            expr("count(*) AS cards"),
            expr("count_if(rejects_first_load) AS if_first"),
            expr("count(reject_reason) AS if_later"),
        )
    )
    return runs.join(counts, "feed", "left").selectExpr(
        "feed",
        "is_initial",
        "cards",
        "is_refused",
        "if(is_initial, if_first, if_later) AS quarantined",
        "0L appended",
    )


@job
def load_run_day(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: ListingStore | None = None,
    snapshot_dir: str | None = None,
    run_date: datetime.date | None = None,
    lanes: int = 2,
) -> DataFrame:
    """Load the runs for ``run_date`` (default: today) and return the full ledger."""
    feeds, listings = read_tables(spark, data_dir, "feeds", "listings")
    target = LoadTarget.in_folder(spark, output_dir, listings, store, snapshot_dir)
    load_day(read_captures(spark, data_dir), feeds, target, run_date, lanes)
    return get_ledger(spark, target).read().drop("is_refused")


@job
def load_captured_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: ListingStore | None = None,
    snapshot_dir: str | None = None,
    lanes: int = 2,
) -> DataFrame:
    """Backfill by running the daily load for each captured date in order, and return the full ledger."""
    feeds, listings = read_tables(spark, data_dir, "feeds", "listings")
    captures = read_captures(spark, data_dir)
    target = LoadTarget.in_folder(spark, output_dir, listings, store, snapshot_dir)
    for day in list_run_dates(captures):
        load_day(captures, feeds, target, day, lanes)
    return get_ledger(spark, target).read().drop("is_refused")
