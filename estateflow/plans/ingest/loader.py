"""Core load logic: write validated cards to the quarantine, dated CSV snapshots and the store.

Cost scales with the runs being loaded. Pages of other runs are not parsed, and for a ``FileStore`` only the batches
added since the last load are scanned.
"""

import datetime
from enum import Enum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    isnull,
    lit,
    localtimestamp,
    md5,
    regexp_replace,
    struct,
    to_json,
    uuid,
    when,
)

from estateflow.functions.feeds import (
    feed_slug,
    snapshot_name,
    table_name,
    template_slug,
)
from estateflow.operators.cards import (
    captured_cards,
    get_unique_cards,
    flag_invalid_cards,
    parse_card_fields,
    deduplicate_cards,
    normalize_raw_cards,
)
from estateflow.operators.cutoff import DAILY_CUTOFF, Cutoff, with_load_mode
from estateflow.operators.joins import (
    skew_safe_join,
    build_pushdown_filter,
    prefilter_by_keys,
)
from estateflow.plans.ingest.journal import LOAD, Journal, LoadTarget
from estateflow.schemas import CARD_KEY, RUN_KEY, enforce_schema
from estateflow.sources.files import path_exists
from estateflow.sources.filesystem import exists
from estateflow.sources.stores import ListingStore
from estateflow.workspace import materialize, short_lived_tables


class LoadMode(Enum):
    """Whether runs are initial loads, which keep every card, or incremental loads, which apply the cutoff."""

    AUTO = "auto"
    FULL = "full"
    INCREMENTAL = "incremental"


class LoadResult(NamedTuple):
    """The result of a load, including any interrupted load that it recovered.

    ``runs`` has each run's ``snapshot_name``, ``is_initial``, ``is_refused`` and the reason as ``refusal``.
    ``listings`` holds the appended rows, each with the key of its source card. Both remain readable until the
    application ends.
    """

    runs: DataFrame
    listings: DataFrame


def load_pages(
    captures: DataFrame,
    target: LoadTarget,
    feeds: DataFrame | None = None,
    mode: LoadMode = LoadMode.AUTO,
    cutoff: Cutoff = DAILY_CUTOFF,
) -> LoadResult:
    """Load every run in a table of captured pages, optionally limited to ``feeds``.

    A run is rejected with 'loaded_before' if its snapshot folder exists, or with 'no_table' if its table is missing
    from the store. In the latter case, a later load picks it up once the table exists.
    """
    spark = captures.sparkSession
    captures = enforce_schema(captures, "page_snapshots")
    with Journal.open(spark, target) as journal:
        runs, captures = _find_pending_runs(journal, captures, feeds)
        cards = materialize(extract_validated_cards(captures), "cards")
        return _load(journal, cards, runs, mode, cutoff, has_repeats=False)


def load_cards(
    raw_cards: DataFrame,
    target: LoadTarget,
    feeds: DataFrame | None = None,
    mode: LoadMode = LoadMode.AUTO,
    cutoff: Cutoff = DAILY_CUTOFF,
) -> LoadResult:
    """Like ``load_pages``, but for cards already extracted by the crawler."""
    spark = raw_cards.sparkSession
    raw_cards = enforce_schema(raw_cards, "raw_cards")
    with Journal.open(spark, target) as journal:
        runs, raw_cards = _find_pending_runs(journal, raw_cards, feeds)
        cards = flag_invalid_cards(normalize_raw_cards(raw_cards)).selectExpr(
            "*", "bigint(NULL) AS capture_id"
        )
        return _load(journal, cards, runs, mode, cutoff, has_repeats=True)


def append_delivery(
    raw_cards: DataFrame, store: ListingStore, batch: str | None = None
) -> None:
    """Idempotently append a batch of cards to their feeds' tables, with no cutoff or snapshot.

    The batch is identified by ``batch``, or else by an order-independent checksum of its cards. Each id is a
    deterministic UUID built from that identifier and the card key, so even a store that does not track batches can
    detect existing rows.
    """
    with short_lived_tables(raw_cards.sparkSession):
        cards = materialize(get_unique_cards(raw_cards), "delivery")
        if batch is None:
            card_count, checksum = cards.selectExpr(
                "count(*)", "bit_xor(xxhash64(*))"
            ).first()
            batch = f"{card_count} cards, checksum {checksum}"
        digest = md5(to_json(struct(lit(batch), *CARD_KEY)))
        deterministic_id = regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
        )
        listings = cards.withColumns(
            {
                "id": deterministic_id,
                "loaded_at": col("fetched_at"),
                "table_name": col("feed"),
            }
        )
        store.append(listings, batch, resumed=True)


def extract_validated_cards(
    captures: DataFrame, runs: DataFrame | None = None
) -> DataFrame:
    """Parse cards from captured pages and flag invalid ones. ``runs`` is only a prefilter; other runs may remain."""
    if runs is not None:
        captures = prefilter_by_keys(captures, runs.select(*RUN_KEY))
    return flag_invalid_cards(parse_card_fields(captured_cards(captures)))


def list_runs(rows: DataFrame, feeds: DataFrame | None = None) -> DataFrame:
    """Return the distinct runs in a table of captures or cards, each with its ``table_name`` and ``snapshot_name``.

    ``captures`` is a checksum that changes when a capture is added to the run; it is null for cards.
    """
    capture_hash = "xxhash64(capture_id)" if "capture_id" in rows.columns else "NULL"
    runs = rows.groupBy(*RUN_KEY).agg(
        expr(f"sum({capture_hash}::DECIMAL(28)) AS captures")
    )
    slug = feed_slug("feed")
    if feeds is not None:
        runs = runs.join(feeds.select("feed", "url_template"), "feed")
        slug = template_slug("url_template")
    named_runs = runs.withColumns(
        {
            "table_name": table_name(slug),
            "snapshot_name": snapshot_name(slug, "run_date"),
        }
    )
    return named_runs.drop("url_template")


def list_run_dates(rows: DataFrame) -> list[datetime.date]:
    """Return the distinct values of ``run_date`` in ascending order."""
    return sorted(
        run_date for (run_date,) in rows.select("run_date").distinct().collect()
    )


def with_store_stats(
    feeds: DataFrame, store: ListingStore, facts: DataFrame
) -> DataFrame:
    """Left join per-``feed`` store statistics onto configured feeds. Some stores use the table name as the join key."""
    join_key = (
        col("feed")
        if store.feed_key == "feed"
        else table_name(template_slug("url_template"))
    )
    return feeds.join(
        facts.withColumnRenamed("feed", "_stored"), join_key == col("_stored"), "left"
    ).drop("_stored")


def with_totals(feeds: DataFrame, store: ListingStore, totals: DataFrame) -> DataFrame:
    """Add ``stored_rows`` and ``max_date`` from the store's ``latest_dates`` to each configured feed."""
    return with_store_stats(feeds, store, totals).fillna({"stored_rows": 0})


def resolve_load_modes(feeds: DataFrame, target: LoadTarget) -> DataFrame:
    """Add ``stored_rows``, ``max_date`` and the next run's ``is_initial`` flag to each configured feed. Read-only.

    The next load first recovers any interrupted job, so that job's pending dates also count towards the mode.
    """
    feed_stats = with_totals(feeds, target.store, target.store.latest_dates())
    if (pending_listings := Journal(feeds.sparkSession, target).coming()) is None:
        return feed_stats.withColumn("is_initial", isnull("max_date"))
    feed_stats = feed_stats.join(
        pending_listings.groupBy("feed").agg(F.max("date").alias("coming")),
        "feed",
        "left",
    )
    return feed_stats.selectExpr(
        "* EXCEPT (coming)", "coalesce(max_date, coming) IS NULL AS is_initial"
    )


def _find_pending_runs(
    journal: Journal, rows: DataFrame, feeds: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Return the runs not covered by a recovered load, each with its ``refusal``, and the prefiltered input rows."""
    spark = journal.spark
    target = journal.target
    runs = list_runs(rows, feeds)
    if (recovered_runs := journal.delivered(LOAD, "runs")) is not None:
        runs = runs.join(recovered_runs, list(RUN_KEY), "left_anti")
    reject_reason = when(~target.store.has_table(col("table_name")), "no_table")
    if has_snapshots := exists(spark, target.snapshot_dir):
        reject_reason = reject_reason.when(
            path_exists(spark, target.snapshot_dir, "snapshot_name"), "loaded_before"
        )
    runs = runs.withColumn("refusal", reject_reason).selectExpr(
        "*", "refusal IS NOT NULL AS is_refused"
    )
    if feeds is None and not has_snapshots:
        return runs, rows
    runs = materialize(runs, "runs")
    accepted_runs = runs.filter("NOT is_refused").select(*RUN_KEY)
    return runs, prefilter_by_keys(
        (
            rows.filter(build_pushdown_filter(accepted_runs, "run_date"))
            if has_snapshots
            else rows
        ),
        accepted_runs,
    )


def _load(
    journal: Journal,
    cards: DataFrame,
    runs: DataFrame,
    mode: LoadMode,
    cutoff: Cutoff,
    has_repeats: bool,
) -> LoadResult:
    """Determine each run's load mode and each card's outcome, record them in a journal entry, and commit it."""
    entry = journal.new_entry(LOAD)
    runs = runs.withColumns({"mode": lit(mode.value), "loaded_at": localtimestamp()})
    if mode is LoadMode.AUTO:
        dated_feeds = journal.dated_feeds(
            runs.filter("refusal IS DISTINCT FROM 'no_table'")
        )
        runs = with_load_mode(runs, cards, dated_feeds, loaded="NOT is_refused")
    else:
        card_counts = cards.groupBy(*RUN_KEY).agg(count("*").alias("card_rows"))
        runs = runs.join(card_counts, list(RUN_KEY), "left").withColumn(
            "is_initial", lit(mode is LoadMode.FULL)
        )
    runs = entry.record("runs", runs)

    accepted_runs = runs.filter("NOT is_refused").select(
        *RUN_KEY, "table_name", "snapshot_name", "is_initial", "loaded_at"
    )
    cards = cutoff.decide(skew_safe_join(cards, accepted_runs, RUN_KEY)).filter(
        "outcome <> 'cut'"
    )
    entry.record(
        "cards",
        (deduplicate_cards(cards) if has_repeats else cards).withColumn("id", uuid()),
    )
    journal.commit(entry)
    return LoadResult(journal.delivered(LOAD, "runs"), journal.appended(LOAD))
