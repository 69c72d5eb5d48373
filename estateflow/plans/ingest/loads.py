"""Jobs that append listings to the store. Rerun an interrupted job with the same arguments to resume it.

The store and snapshots default to ``output_dir``; ``store`` and ``snapshot_dir`` override their locations.
``run_date`` limits a load to one day's runs, and ``lanes`` is the number of lanes that the crawler used.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, localtimestamp, uuid

from estateflow.catalog import job
from estateflow.operators.cards import normalize_raw_cards
from estateflow.operators.cutoff import Cutoff
from estateflow.operators.joins import join_summary
from estateflow.operators.listings import filter_through_month, latest_dates
from estateflow.operators.ordering import first_per_group
from estateflow.plans.ingest.journal import BACKFILL, Journal, LoadTarget
from estateflow.plans.ingest.loader import (
    LoadMode,
    load_cards,
    load_pages,
    resolve_load_modes,
)
from estateflow.schemas import CARD_KEY, CONTENT_COLUMNS, RUN_KEY, TEXT_COLUMNS
from estateflow.sources.snapshots import restore_snapshots
from estateflow.sources.stores import ListingStore
from estateflow.sources.tables import (
    read_captures,
    read_validated_table,
    read_table,
    read_tables,
)


def _filter_by_run_date(df: DataFrame, run_date: datetime.date | None) -> DataFrame:
    return df.filter(col("run_date") == run_date) if run_date else df


@job
def ingest_all_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: ListingStore | None = None,
    snapshot_dir: str | None = None,
    run_date: datetime.date | None = None,
    lanes: int = 2,
) -> DataFrame:
    """Load the captured pages of every configured feed, each run in the mode that its table calls for."""
    feeds, listings = read_tables(spark, data_dir, "feeds", "listings")
    target = LoadTarget.in_folder(spark, output_dir, listings, store, snapshot_dir)
    result = load_pages(
        _filter_by_run_date(read_captures(spark, data_dir), run_date),
        target,
        feeds,
        cutoff=Cutoff(lanes),
    )
    return result.listings.selectExpr(*CARD_KEY, "is_initial", *TEXT_COLUMNS, "date")


@job
def ingest_full(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: ListingStore | None = None,
    snapshot_dir: str | None = None,
    run_date: datetime.date | None = None,
) -> DataFrame:
    """Load every well-formed card from every captured result page into an empty store."""
    target = LoadTarget.in_folder(spark, output_dir, None, store, snapshot_dir)
    result = load_pages(
        _filter_by_run_date(read_captures(spark, data_dir), run_date),
        target,
        mode=LoadMode.FULL,
    )
    return result.listings.selectExpr(*CARD_KEY, *TEXT_COLUMNS, "date")


@job
def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: ListingStore | None = None,
    snapshot_dir: str | None = None,
    run_date: datetime.date | None = None,
    lanes: int = 2,
) -> DataFrame:
    """Load each captured run incrementally, keeping only the cards before the first stop card in their lane."""
    target = LoadTarget.in_folder(spark, output_dir, None, store, snapshot_dir)
    captures = _filter_by_run_date(read_captures(spark, data_dir), run_date)
    result = load_pages(
        captures, target, mode=LoadMode.INCREMENTAL, cutoff=Cutoff(lanes)
    )
    return result.listings.selectExpr(*CARD_KEY, *TEXT_COLUMNS, "date")


@job
def load_card_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: ListingStore | None = None,
    snapshot_dir: str | None = None,
    run_date: datetime.date | None = None,
    lanes: int = 2,
) -> DataFrame:
    """Load the cards extracted by the crawler, choosing each run's mode from the state of its table."""
    target = LoadTarget.in_folder(
        spark, output_dir, read_table(spark, data_dir, "listings"), store, snapshot_dir
    )
    result = load_cards(
        _filter_by_run_date(
            read_validated_table(spark, data_dir, "raw_cards"), run_date
        ),
        target,
        cutoff=Cutoff(lanes),
    )
    return result.listings.selectExpr(*CARD_KEY, "is_initial", *TEXT_COLUMNS, "date")


@job
def guard_repeated_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore archived snapshots, run the daily load, and report which runs were rejected as already loaded."""
    feeds, raw_cards, archive = read_tables(
        spark, data_dir, "feeds", "raw_cards", "snapshot_files"
    )
    target = LoadTarget.in_folder(spark, output_dir)
    restore_snapshots(archive, target.snapshot_dir)
    runs, listings = load_cards(raw_cards, target, feeds, LoadMode.INCREMENTAL)
    return runs.join(
        listings.groupBy(*RUN_KEY).count(), list(RUN_KEY), "left"
    ).selectExpr(
        *RUN_KEY,
        "snapshot_name",
        "if(is_refused, 'refused', 'loaded') AS status",
        "coalesce(count, 0) AS appended_rows",
    )


@job
def ingest_then_early_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all feeds, then return the updated store's January and February rows, ordered by feed and date."""
    feeds, listings = read_tables(spark, data_dir, "feeds", "listings")
    target = LoadTarget.in_folder(spark, output_dir, listings)
    load_pages(read_captures(spark, data_dir), target, feeds)
    new_listings = target.store.read_appended().withColumn("is_new", lit(True))
    all_listings = target.store.history.withColumn("is_new", lit(False)).unionByName(
        new_listings
    )
    return (
        filter_through_month(all_listings)
        .orderBy("feed", "date", "id")
        .selectExpr(*CONTENT_COLUMNS, "is_new")
    )


@job
def load_mode(
    spark: SparkSession,
    data_dir: str,
    store: ListingStore | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Return each configured feed's row count, latest date and whether its next run will be an initial load."""
    feeds = read_table(spark, data_dir, "feeds")
    if store:
        modes = resolve_load_modes(
            feeds,
            LoadTarget.in_folder(spark, None, store=store, snapshot_dir=snapshot_dir),
        )
        return modes.select("feed", "stored_rows", "max_date", "is_initial")
    return feeds.join(
        latest_dates(read_table(spark, data_dir, "listings")), "feed", "left"
    ).selectExpr(
        "feed",
        "coalesce(stored_rows, 0) AS stored_rows",
        "max_date",
        "max_date IS NULL AS is_initial",
    )


def find_missed_cards(raw_cards: DataFrame, stored_dates: DataFrame) -> DataFrame:
    """Return the first card of each listing published after its feed's latest stored date."""
    cards = normalize_raw_cards(raw_cards).filter("date <= run_date")
    missed_cards = join_summary(cards, stored_dates, ["feed"], "left").filter(
        "max_date IS NULL OR date > max_date"
    )
    deduplicated_cards = first_per_group(
        missed_cards, CONTENT_COLUMNS, ["run_date", "page_num", "card_pos"]
    )
    return deduplicated_cards.selectExpr(*CARD_KEY, *TEXT_COLUMNS, "date")


def backfill(raw_cards: DataFrame, target: LoadTarget) -> DataFrame:
    """Append the rows from ``find_missed_cards`` with new ids, and return them plus those of any recovered backfill.

    The store's latest dates are read only after journal recovery. Otherwise a partial append would advance the feed's
    high-water mark and permanently hide the remaining rows, and an interrupted load's cards would be treated as missed.
    """
    with Journal.open(raw_cards.sparkSession, target) as journal:
        missed_cards = find_missed_cards(raw_cards, journal.totals())
        metadata_columns = {
            "id": uuid(),
            "loaded_at": localtimestamp(),
            "table_name": col("feed"),
        }
        journal.append(BACKFILL, missed_cards.withColumns(metadata_columns))
    return journal.appended(BACKFILL)


@job
def backfill_missed_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: ListingStore | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Backfill missed runs: deduplicate and append all cards newer than their feed's latest stored date."""
    raw_cards, listings = read_tables(spark, data_dir, "raw_cards", "listings")
    new_listings = backfill(
        raw_cards,
        LoadTarget.in_folder(spark, output_dir, listings, store, snapshot_dir),
    )
    return new_listings.drop("id", "loaded_at", "table_name")
