"""Re-parse captured pages to release quarantined cards and backfill missing values in stored listings."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, localtimestamp, struct

from estateflow.catalog import job
from estateflow.operators.cards import (
    CARD_SELECTOR,
    CARD_LAYOUT,
    parse_card_fields,
    get_latest_captures,
)
from estateflow.operators.cutoff import DAILY_CUTOFF, Cutoff
from estateflow.operators.extraction import explode_records, find_records
from estateflow.operators.joins import build_pushdown_filter, prefilter_by_keys
from estateflow.operators.markup import Field
from estateflow.plans.crawl.undated import with_inferred_dates
from estateflow.plans.ingest.journal import LOAD, MEND, RELEASE, Journal, LoadTarget
from estateflow.plans.ingest.loader import load_pages, list_run_dates
from estateflow.schemas import CARD_KEY, TEXT_COLUMNS, enforce_schema
from estateflow.sources.stores import FileStore, ListingStore
from estateflow.sources.tables import read_captures, read_tables
from estateflow.workspace import materialize

_CAPTURED_CARD_KEY = [*CARD_KEY, "capture_id"]


def _relax_selectors(field: Field) -> Field:
    return replace(
        field,
        path=tuple(replace(step, tag=None, among_others=True) for step in field.path),
    )


# The site sometimes reorders a field's classes, adds one, or puts the title in another tag.
REPAIRED_LAYOUT = {
    name: _relax_selectors(CARD_LAYOUT[name])
    for name in TEXT_COLUMNS
    if name in CARD_LAYOUT
}


def _reparse_cards(
    captures: DataFrame, cards: DataFrame, layout: Mapping[str, Field]
) -> DataFrame:
    """Re-parse the source captures of ``cards`` with ``layout``, returning at least every card in those captures."""
    capture_keys = materialize(
        cards.select("capture_id", "run_date").distinct(), "sources"
    )
    candidates = prefilter_by_keys(
        enforce_schema(captures, "page_snapshots").filter(
            build_pushdown_filter(capture_keys, "run_date")
        ),
        capture_keys,
    )
    pages = find_records(candidates, CARD_SELECTOR, layout).join(
        capture_keys, capture_keys.columns, "left_semi"
    )
    return explode_records(get_latest_captures(pages), "card_pos")


def release_cards(
    captures: DataFrame, target: LoadTarget, cutoff: Cutoff = DAILY_CUTOFF
) -> DataFrame:
    """Repair quarantined cards from their captures, append those that become valid, and return the quarantine table.

    A location with no span falls back to its element's text, a missing label becomes '', and an unparseable day is
    inferred. Cards from an initial load are 'released'. A card from an incremental load is 'cut_off' if it is a stop
    card or follows its lane's stop card, and otherwise 'held' while it has no date. Repaired cards never cut off others.
    """
    with Journal.open(captures.sparkSession, target) as journal:
        unreleased = journal.quarantine.read().filter("status <> 'released'")
        layout = {name: CARD_LAYOUT[name] for name in ("location", "day")}
        reparsed = _reparse_cards(
            captures,
            unreleased,
            layout | {"outer": Field(CARD_LAYOUT["location"].path[:1])},
        )
        repaired = with_inferred_dates(
            parse_card_fields(
                reparsed.withColumn("location", coalesce("location", "outer"))
            )
        )
        repaired_fields = cutoff.flag_stops(repaired).select(
            *_CAPTURED_CARD_KEY, "address", "date", "is_stop"
        )
        updated_cards = unreleased.drop("address", "date").join(
            repaired_fields, _CAPTURED_CARD_KEY
        )
        status = """CASE WHEN is_initial THEN 'released'
                         WHEN is_stop OR NOT is_before_stop THEN 'cut_off'
                         WHEN date IS NULL THEN 'held' ELSE 'released' END"""
        entry = journal.new_entry(RELEASE)
        entry.record(
            "cards",
            updated_cards.withColumns(
                {"status": expr(status), "loaded_at": localtimestamp()}
            ),
        )
        journal.commit(entry)
    return journal.quarantine.read()


def backfill_missing_values(
    captures: DataFrame,
    target: LoadTarget,
    layout: Mapping[str, Field] = REPAIRED_LAYOUT,
) -> DataFrame:
    """Backfill empty ('') fields of loaded listings with values that ``layout`` extracts from their cards, keeping ids.

    Returns the changes, which are also written to the change log. The target's store must be a ``FileStore``; only
    the months containing listings loaded on these captures' run dates are read.
    """
    if unsupported_fields := layout.keys() - REPAIRED_LAYOUT.keys():
        raise ValueError(
            f"listings do not store {', '.join(sorted(unsupported_fields))} as extracted"
        )
    has_empty_field = " OR ".join(f"{name} = ''" for name in layout)
    with Journal.open(captures.sparkSession, target) as journal:
        origins = (
            journal.origins(list_run_dates(captures))
            .filter("outcome = 'kept'")
            .select("id", "date", *_CAPTURED_CARD_KEY)
        )
        incomplete = materialize(
            target.store.find(origins)
            .filter(has_empty_field)
            .select("id", *layout)
            .join(origins, "id"),
            "gaps",
        )
        reparsed = _reparse_cards(captures, incomplete, layout).select(
            *_CAPTURED_CARD_KEY, struct(*layout).alias("new")
        )
        stack_args = ", ".join(
            f"'{name}', if({name} = '', new.{name}, NULL)" for name in layout
        )
        changes = incomplete.join(reparsed, _CAPTURED_CARD_KEY).selectExpr(
            "id",
            "date",
            *CARD_KEY,
            f"stack({len(layout)}, {stack_args}) AS (field, new_value)",
        )
        entry = journal.new_entry(MEND)
        if not entry.record("changes", changes.filter("new_value <> ''")).isEmpty():
            journal.commit(entry)
    changes = journal.delivered(MEND, "changes")
    return (
        journal.change_log.read().limit(0) if changes is None else changes.drop("date")
    )


def _ensure_target_loaded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    store: ListingStore | None,
    snapshot_dir: str | None,
) -> LoadTarget:
    """Load any new runs into the target and return it."""
    feeds, listings = read_tables(spark, data_dir, "feeds", "listings")
    target = LoadTarget.in_folder(spark, output_dir, listings, store, snapshot_dir)
    # An interrupted repair has already run its load, so leave it for the repair job to resume and report.
    if (
        pending_entry := Journal(spark, target).unfinished()
    ) is None or pending_entry.kind == LOAD:
        load_pages(read_captures(spark, data_dir), target, feeds)
    return target


@job
def release_quarantined_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: ListingStore | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Run the load, append quarantined cards that are valid after repair, and report why the rest are excluded."""
    target = _ensure_target_loaded(spark, data_dir, output_dir, store, snapshot_dir)
    quarantine = release_cards(read_captures(spark, data_dir), target).fillna(
        "", TEXT_COLUMNS
    )
    return quarantine.select(
        *CARD_KEY, "reject_reason", "status", *TEXT_COLUMNS, "date"
    )


@job
def reextract_stored_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: FileStore | None = None,
    snapshot_dir: str | None = None,
    layout: Mapping[str, Field] = REPAIRED_LAYOUT,
) -> DataFrame:
    """Run the load, re-parse the pages with repaired selectors, and backfill missing listing values."""
    target = _ensure_target_loaded(spark, data_dir, output_dir, store, snapshot_dir)
    return backfill_missing_values(
        read_captures(spark, data_dir), target, layout
    ).select(*CARD_KEY, "field", "new_value")
