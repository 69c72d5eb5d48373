"""Reprocess runs that have late-arriving pages.

A load rejects any run that was already loaded. However, a page that timed out may be fetched hours later, bringing
new cards, different cards at existing positions, or a stop card that ends the lane earlier. It can even change the
load mode of the feed's later runs. These runs are reprocessed and diffed against the store by card key.

The journal keeps a checksum of each run's captures, so only runs with new captures are parsed again, and only store
files that contain a changed row are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, uuid

from estateflow.catalog import job
from estateflow.operators.cutoff import DAILY_CUTOFF, Cutoff, with_load_mode
from estateflow.operators.joins import skew_safe_join
from estateflow.plans.ingest.journal import RELOAD, Journal, LoadTarget
from estateflow.plans.ingest.loader import (
    LoadMode,
    extract_validated_cards,
    list_runs,
    list_run_dates,
)
from estateflow.schemas import CARD_KEY, RUN_KEY, TEXT_COLUMNS, enforce_schema
from estateflow.sources.files import path_exists
from estateflow.sources.stores import FileStore
from estateflow.sources.tables import read_captures, read_tables
from estateflow.workspace import materialize

_LISTING_STRUCT = f"struct({', '.join(TEXT_COLUMNS)}, date) AS listing"
# While these columns are unchanged, a quarantined card keeps its status and a released card keeps its stored row.
_VERDICT_KEY = [*CARD_KEY, "capture_id", "is_initial", "is_before_stop"]


def reload_runs(
    captures: DataFrame,
    target: LoadTarget,
    feeds: DataFrame,
    cutoff: Cutoff = DAILY_CUTOFF,
) -> DataFrame:
    """Update the store, snapshots and quarantine to match what a load of all ``captures`` would have produced.

    Returns the rows written to the reload log: each card key whose listing is 'added', 'removed' or 'replaced', with
    its ``id``. Card keys that remain keep their ids, and repairs are preserved on pages that were not refetched.
    New runs are loaded; runs that have a snapshot but no journal metadata are skipped.

    The target's store must be a ``FileStore``. ``captures`` must contain complete runs and, if it includes a feed's
    initial load, that feed's later runs. Raises ``ValueError`` if the source capture of a stored row is missing.
    """
    spark = captures.sparkSession
    captures = enforce_schema(captures, "page_snapshots")
    with Journal.open(spark, target) as journal:
        if not (
            runs := _find_affected_runs(
                journal, materialize(list_runs(captures, feeds), "runs")
            )
        ).isEmpty():
            _reprocess_runs(
                journal, captures, _find_runs_to_reprocess(journal, runs), cutoff
            )
    card_diff = journal.delivered(RELOAD, "places")
    if card_diff is None:
        return journal.reload_log.read().limit(0)
    return card_diff.filter("change IS NOT NULL").select(
        *journal.reload_log.schema.names
    )


def _find_affected_runs(journal: Journal, runs: DataFrame) -> DataFrame:
    """Return each feed's runs starting at the first that ``is_stale``, i.e. whose captures differ from those loaded."""
    loaded_runs = journal.runs(list_run_dates(runs)).selectExpr(
        *RUN_KEY, "mode", "is_initial AS was_initial", "captures AS seen"
    )
    has_snapshot = path_exists(
        journal.spark, journal.target.snapshot_dir, "snapshot_name"
    )
    affected_runs = (
        runs.join(loaded_runs, list(RUN_KEY), "left")
        .withColumn("is_new", isnull("mode") & ~has_snapshot)
        .filter("is_new OR seen IS NOT NULL")
        .selectExpr("*", "captures IS DISTINCT FROM seen AS is_stale")
        .selectExpr(
            "*",
            "bool_or(is_stale) OVER (PARTITION BY feed ORDER BY run_date) AS is_affected",
        )
        .filter("is_affected")
    )
    return materialize(affected_runs.fillna({"mode": LoadMode.AUTO.value}), "runs")


def _find_runs_to_reprocess(journal: Journal, affected_runs: DataFrame) -> DataFrame:
    """Return the stale runs and the runs whose load mode may change as a result.

    ``starts_dated`` indicates whether the feed's table had a non-null date before its first affected run. It is false
    if any affected run was an initial load, true if all were incremental, and read from the store if none was loaded.
    """
    runs = (
        affected_runs.selectExpr(
            "*",
            "bool_or(if(mode = 'auto', was_initial, NULL)) OVER (PARTITION BY feed) AS had_first",
        )
        .join(
            journal.dated_feeds(affected_runs).withColumn("is_dated", lit(True)),
            "feed",
            "left",
        )
        .selectExpr("*", "coalesce(NOT had_first, is_dated, false) AS starts_dated")
    )
    return materialize(runs.filter("is_stale OR NOT starts_dated"), "runs")


def _reprocess_runs(
    journal: Journal, captures: DataFrame, runs: DataFrame, cutoff: Cutoff
) -> None:
    """Reprocess the runs, record the diff against the store in a journal entry, and commit it."""
    run_dates = list_run_dates(runs)
    captures = captures.filter(col("run_date").isin(run_dates))
    lineage, quarantine = (
        skew_safe_join(df, runs.select(*RUN_KEY), RUN_KEY)
        for df in (journal.origins(run_dates), journal.quarantine.read())
    )
    loaded_captures = materialize(
        lineage.select(*RUN_KEY, "capture_id").distinct(), "captures"
    )
    if missing := loaded_captures.join(
        captures.select("capture_id").distinct(), "capture_id", "left_anti"
    ).first():
        raise ValueError(
            f"the run of {missing.feed} on {missing.run_date} lacks its loaded capture {missing.capture_id}"
        )

    entry = journal.new_entry(RELOAD)
    cards = materialize(extract_validated_cards(captures, runs), "cards")
    runs = with_load_mode(
        runs, cards, runs.filter("starts_dated").select("feed").distinct()
    )
    runs = entry.record(
        "runs",
        runs.withColumn(
            "is_initial", expr("if(mode = 'auto', is_initial, was_initial)")
        ),
    )
    run_metadata = runs.select(*RUN_KEY, "table_name", "snapshot_name", "is_initial")
    cards = cutoff.decide(skew_safe_join(cards, run_metadata, RUN_KEY))

    rejected_cards = cards.filter("outcome = 'rejected'")
    existing_rejects = quarantine.join(rejected_cards, _VERDICT_KEY, "left_semi")
    new_rejects = rejected_cards.join(quarantine, _VERDICT_KEY, "left_anti").selectExpr(
        "*", "'quarantined' AS status"
    )
    new_rejects = new_rejects.withColumn("id", uuid()).select(*existing_rejects.columns)
    released_cards = entry.record(
        "quarantine", existing_rejects.unionByName(new_rejects)
    ).filter("status = 'released'")

    lineage_columns = [*CARD_KEY, "capture_id", "id", "date"]
    stored_keys = (
        lineage.filter("outcome = 'kept'")
        .select(lineage_columns)
        .union(quarantine.filter("status = 'released'")[lineage_columns])
    )
    stored_keys = materialize(stored_keys.distinct(), "origins")
    stored_listings = (
        journal.target.store.find(stored_keys)
        .drop("feed")
        .join(stored_keys.drop("date"), "id")
    )
    expected_listings = cards.filter("outcome = 'kept'").unionByName(
        released_cards, allowMissingColumns=True
    )
    entry.record(
        "places",
        skew_safe_join(
            diff_by_card_key(stored_listings, expected_listings), run_metadata, RUN_KEY
        ),
    )
    journal.commit(entry)


def diff_by_card_key(
    stored_listings: DataFrame, expected_listings: DataFrame
) -> DataFrame:
    """Return every card key from either side with its ``change`` (null if unchanged) and resulting listing.

    Removed keys carry their previous listing. A card whose capture is unchanged keeps its stored values.
    """
    old = stored_listings.selectExpr(
        *CARD_KEY, f"struct({_LISTING_STRUCT}, capture_id, id, loaded_at) AS old"
    )
    new = expected_listings.selectExpr(
        *CARD_KEY, f"struct({_LISTING_STRUCT}, capture_id) AS new"
    )
    change_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                     WHEN new.capture_id <> old.capture_id AND new.listing <> old.listing THEN 'replaced' END"""
    return (
        old.join(new, list(CARD_KEY), "full")
        .selectExpr("*", f"{change_expr} AS change")
        .selectExpr(
            "*",
            "if(change IN ('added', 'replaced'), new.listing, old.listing) AS listing",
        )
        .selectExpr(
            *CARD_KEY,
            "change",
            "listing.*",
            "coalesce(old.id, uuid()) AS id",
            "coalesce(old.loaded_at, localtimestamp()) AS loaded_at",
            "new.capture_id",
            "old.listing.date AS stored_date",
        )
    )


@job
def reload_late_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: FileStore | None = None,
    snapshot_dir: str | None = None,
    lanes: int = 2,
) -> DataFrame:
    """Reload runs that were loaded before their retried pages arrived, and return the changed listings."""
    feeds, listings = read_tables(spark, data_dir, "feeds", "listings")
    target = LoadTarget.in_folder(spark, output_dir, listings, store, snapshot_dir)
    return reload_runs(
        read_captures(spark, data_dir), target, feeds, Cutoff(lanes)
    ).drop("id")
