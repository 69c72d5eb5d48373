"""Individual load steps exposed as standalone jobs, for debugging which step mishandled a card."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, uuid, when

from estateflow.catalog import job
from estateflow.functions import feeds as urls
from estateflow.operators.cards import (
    captured_cards,
    get_unique_cards,
    flag_invalid_cards,
    parse_card_fields,
    get_page_counts,
)
from estateflow.operators.cutoff import DAILY_CUTOFF
from estateflow.operators.joins import skew_safe_join
from estateflow.plans.ingest.loader import append_delivery, list_runs
from estateflow.schemas import (
    CARD_FIELDS,
    CARD_KEY,
    CONTENT_COLUMNS,
    PAGE_KEY,
    RUN_KEY,
    TEXT_COLUMNS,
)
from estateflow.sources.files import path_exists, read_files
from estateflow.sources.snapshots import parse_snapshots, write_snapshots
from estateflow.sources.stores import FileStore, ListingStore
from estateflow.sources.tables import read_captures, read_table, read_tables
from estateflow.workspace import materialize, new_folder


def _delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_unique_cards(read_table(spark, data_dir, "raw_cards"))


def _materialize_cards_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a UUID to each delivered card and materialize the result so the ids are stable across reads."""
    return materialize(
        _delivered(spark, data_dir).withColumn("id", uuid()), "identified"
    )


def _read_captured_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    return captured_cards(read_captures(spark, data_dir), fields).selectExpr(
        *CARD_KEY, *fields
    )


@job
def feed_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each feed's slug and table name from its URL template."""
    slug = urls.template_slug("url_template")
    feeds = read_table(spark, data_dir, "feeds")
    return feeds.select(
        "feed", slug.alias("slug"), urls.table_name(slug).alias("table_name")
    )


@job
def page_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the URL of each captured page of a configured feed, including landing pages."""
    captures, feeds = read_tables(spark, data_dir, "page_snapshots", "feeds")
    page_num = col("page_num")
    url = when(page_num == 0, urls.landing_url("url_template")).otherwise(
        urls.page_url("url_template", page_num)
    )
    return skew_safe_join(
        captures.select(*PAGE_KEY).distinct(), feeds, ["feed"]
    ).select(*PAGE_KEY, url.alias("url"))


@job
def snapshot_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot directory and target table for each delivered run of a configured feed."""
    return list_runs(*read_tables(spark, data_dir, "raw_cards", "feeds")).drop(
        "captures"
    )


@job
def total_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the total page count from each captured landing page."""
    return get_page_counts(read_captures(spark, data_dir))


@job
def explode_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every card on the captured result pages."""
    return _read_captured_fields(spark, data_dir, ["day"]).drop("day")


@job
def extract_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields of each captured card that come from element text."""
    return _read_captured_fields(
        spark, data_dir, ["title", "price", "area", "price_per_m2"]
    )


@job
def extract_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each captured card's location, or null if its element has no inner span."""
    return _read_captured_fields(spark, data_dir, ["location"])


@job
def extract_attr_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the fields of each captured card that come from label attributes, with null for missing labels."""
    return _read_captured_fields(spark, data_dir, ["bedrooms", "toilets", "day"])


@job
def flag_malformed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every captured card; ``reject_reason`` is null for valid cards."""
    cards = flag_invalid_cards(
        parse_card_fields(
            _read_captured_fields(
                spark, data_dir, ["location", "bedrooms", "toilets", "day"]
            )
        )
    )
    return cards.selectExpr(*CARD_KEY, "reject_reason", "rejects_first_load")


@job
def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the cards to be loaded from captured pages and delivered rows, keeping duplicates."""
    captured = _read_captured_fields(spark, data_dir, CARD_FIELDS).selectExpr(
        "*", "'pages' AS origin"
    )
    return captured.unionByName(
        _delivered(spark, data_dir).selectExpr(
            *CARD_KEY, *CARD_FIELDS, "'rows' AS origin"
        )
    )


@job
def district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered card's raw location and the address stored for it."""
    return _delivered(spark, data_dir).selectExpr(*CARD_KEY, "location", "address")


@job
def city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered card's raw location and the city used by the cutoff."""
    return _delivered(spark, data_dir).selectExpr(*CARD_KEY, "location", "city")


@job
def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered card's raw ``day`` text and the date parsed from it."""
    return _delivered(spark, data_dir).selectExpr(*CARD_KEY, "day", "date")


@job
def flag_stop_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered card's lane and whether the card would trigger that lane's cutoff in a daily load."""
    return DAILY_CUTOFF.flag_stops(_delivered(spark, data_dir)).selectExpr(
        *CARD_KEY, "lane", "is_stop"
    )


@job
def project_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each delivered card to the listing columns that would be stored."""
    return _delivered(spark, data_dir).selectExpr(*CARD_KEY, *TEXT_COLUMNS, "date")


@job
def row_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an id to every delivered card, then count cards and distinct ids per feed."""
    by_feed = _materialize_cards_with_ids(spark, data_dir).groupBy("feed")
    return by_feed.agg(expr("count(*) AS cards"), expr("count(DISTINCT id) AS ids"))


@job
def sink_csv_snapshot(
    spark: SparkSession, data_dir: str, snapshot_dir: str | None = None
) -> DataFrame:
    """Write every delivered run as a CSV snapshot, with no cutoff, and read back all snapshots in the directory.

    Raises ``FileExistsError`` before writing anything if a run's snapshot directory already exists.
    """
    root_dir = snapshot_dir or new_folder(spark, "snapshots")
    cards = _materialize_cards_with_ids(spark, data_dir)
    runs = materialize(list_runs(cards), "runs")
    if existing_run := runs.filter(
        path_exists(spark, root_dir, "snapshot_name")
    ).first():
        raise FileExistsError(f"{root_dir}/{existing_run.snapshot_name}")
    write_snapshots(skew_safe_join(cards, runs, RUN_KEY), runs, root_dir)
    return parse_snapshots(read_files(spark, root_dir, depth=1)).selectExpr(
        *RUN_KEY, *TEXT_COLUMNS, "date"
    )


@job
def sink_table_append(
    spark: SparkSession,
    data_dir: str,
    store: ListingStore | None = None,
    batch: str | None = None,
) -> DataFrame:
    """Append every delivered card to a store (by default a scratch store on top of ``listings``) and read it back.

    A delivery is identified by ``batch`` if given, otherwise by its content, so retries are idempotent.
    """
    store = store or FileStore(
        spark,
        new_folder(spark, "store"),
        history=read_table(spark, data_dir, "listings"),
    )
    append_delivery(read_table(spark, data_dir, "raw_cards"), store, batch)
    return store.read().selectExpr(*CONTENT_COLUMNS)
