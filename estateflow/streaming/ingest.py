"""Streaming ingestion of captured pages, card rows and CSV snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, uuid

from estateflow.catalog import job
from estateflow.operators.cards import (
    get_unique_cards,
    flag_invalid_cards,
    parse_card_fields,
    read_result_pages,
)
from estateflow.operators.cutoff import (
    BEFORE_STOP,
    DAILY_CUTOFF,
    Cutoff,
    find_first_stops,
)
from estateflow.operators.extraction import explode_records
from estateflow.operators.joins import skew_safe_join
from estateflow.plans.ingest.card_order import KEPT_CARD_COLUMNS
from estateflow.plans.ingest.snapshots import RESTORED_COLUMNS
from estateflow.schemas import CARD_FIELDS, CARD_KEY, LANE_KEY, PAGE_KEY, TEXT_COLUMNS
from estateflow.sources.filesystem import exists
from estateflow.sources.snapshots import (
    RECORD_ORDER,
    unpack_snapshots,
    parse_snapshots,
    get_rejected_records,
    stream_snapshots,
)
from estateflow.sources.tables import read_table, repartition_small_scan, stream_table
from estateflow.streaming.runner import MicroBatch, TableStream

_RUN_KEY_SCHEMA = "feed string, run_date date"
_PAGE_KEY_SCHEMA = f"{_RUN_KEY_SCHEMA}, page_num int"
_CARD_KEY_SCHEMA = f"{_PAGE_KEY_SCHEMA}, card_pos int"
_LISTING_SCHEMA = ", ".join(
    [*(f"{name} string" for name in TEXT_COLUMNS), "date date", "id string"]
)
_RAW_FIELDS_SCHEMA = ", ".join(f"{name} string" for name in CARD_FIELDS)


class PageIngest(TableStream):
    """Maintains the listings from each page's latest successful capture. A newer capture replaces all its page's cards."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.result = self.table(
            "page_listings", f"{_CARD_KEY_SCHEMA}, {_LISTING_SCHEMA}", PAGE_KEY
        )
        self.quarantine = self.table(
            "malformed_cards",
            f"{_CARD_KEY_SCHEMA}, {_RAW_FIELDS_SCHEMA}, reject_reason string",
            PAGE_KEY,
        )
        self.pages = self.table(
            "read_pages",
            f"{_PAGE_KEY_SCHEMA}, fetched_at timestamp_ntz, capture_id bigint",
            PAGE_KEY,
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return read_result_pages(repartition_small_scan(df))

    def update(self, batch: MicroBatch) -> None:
        recency_key = "struct(fetched_at, capture_id)"
        existing_pages = batch.same_runs(self.pages).selectExpr(
            *PAGE_KEY, f"{recency_key} AS known"
        )
        newer_pages = batch.rows.join(existing_pages, list(PAGE_KEY), "left").filter(
            f"known IS NULL OR {recency_key} > known"
        )
        replaced_pages = newer_pages.filter("known IS NOT NULL")
        cards = flag_invalid_cards(
            parse_card_fields(explode_records(newer_pages, "card_pos"))
        )
        self.quarantine.merge(
            batch.number, cards.filter("rejects_first_load"), replaced_pages
        )
        self.result.merge(
            batch.number,
            cards.filter("NOT rejects_first_load").withColumn("id", uuid()),
            replaced_pages,
        )
        self.pages.upsert(batch.number, newer_pages)


@job
def stream_ingest_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest listings from pages as they are captured, handling duplicate and late-arriving pages."""
    return (
        PageIngest(spark, output_dir)
        .drain(stream_table(spark, data_dir, "page_snapshots"))
        .drop("id")
    )


class LiveCutoff(TableStream):
    """Maintains the cards that precede each lane's first stop card. A late stop card retracts the cards after it."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        cutoff: Cutoff = DAILY_CUTOFF,
    ) -> None:
        super().__init__(spark, folder)
        self.cutoff = cutoff
        self.result = self.table(
            "kept_cards",
            f"{_CARD_KEY_SCHEMA}, lane int, title string, address string, city string, date date",
            CARD_KEY,
        )
        self.stops = self.table(
            "lane_stops", f"{_RUN_KEY_SCHEMA}, lane int, stop_ordinal bigint", LANE_KEY
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        dated_cards = get_unique_cards(df).filter("date IS NOT NULL")
        return self.cutoff.flag_stops(dated_cards).selectExpr(
            *KEPT_CARD_COLUMNS, "is_stop"
        )

    def update(self, batch: MicroBatch) -> None:
        existing_stops = batch.same_runs(self.stops)
        batch_stops = find_first_stops(batch.rows)
        joined_stops = batch_stops.join(
            existing_stops.withColumnRenamed("stop_ordinal", "known"),
            list(LANE_KEY),
            "left",
        )
        self.stops.upsert(
            batch.number, joined_stops.filter("known IS NULL OR stop_ordinal < known")
        )

        stops = (
            existing_stops.unionByName(batch_stops)
            .groupBy(*LANE_KEY)
            .agg(expr("min(stop_ordinal) AS stop_ordinal"))
        )
        existing_cards = batch.same_runs(self.result)
        new_cards = (
            skew_safe_join(batch.rows, stops, LANE_KEY, "left")
            .filter(BEFORE_STOP)
            .join(existing_cards, list(CARD_KEY), "left_anti")
        )
        retracted_cards = skew_safe_join(existing_cards, stops, LANE_KEY).filter(
            f"NOT {BEFORE_STOP}"
        )
        self.result.merge(batch.number, new_cards, retracted_cards)


@job
def stream_incremental_cutoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the daily cutoff to a stream of out-of-order cards."""
    return LiveCutoff(spark, output_dir).drain(
        stream_table(spark, data_dir, "raw_cards")
    )


class SnapshotMerge(TableStream):
    """Rebuilds a store with one listing per id from snapshot files alone, regardless of arrival order.

    The top-ranked record for each id is kept in Spark's keyed state, so a batch never reads the listings store.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        self.result = self.table(
            "rebuilt_store",
            f"path string, {_RUN_KEY_SCHEMA}, {_LISTING_SCHEMA}",
            ("id",),
        )
        self.quarantine = self.table(
            "damaged_arrivals",
            f"path string, {_RUN_KEY_SCHEMA}, reject_reason string, record string",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # Malformed records have no id, so key them by file and raw text. That key cannot recur in a later batch.
        malformed_key = expr(
            "if(id IS NULL, struct(path, feed, run_date, reject_reason, record), NULL) AS damage"
        )
        best_record = expr(
            f"min(struct({', '.join(RECORD_ORDER)}, feed, run_date)) AS best"
        )
        return (
            parse_snapshots(stream)
            .groupBy("id", malformed_key)
            .agg(best_record, expr("count(*) AS copies"))
        )

    def update(self, batch: MicroBatch) -> None:
        malformed_records = batch.rows.filter("id IS NULL").selectExpr(
            "damage.*", "explode(sequence(1L, copies))"
        )
        self.quarantine.merge(batch.number, get_rejected_records(malformed_records))
        self.result.upsert(
            batch.number, batch.rows.filter("id IS NOT NULL").select("id", "best.*")
        )


@job
def stream_snapshots_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the archived snapshots into a landing folder and rebuild the store as the files arrive."""
    merge = SnapshotMerge(spark, output_dir)
    landing_dir = f"{merge.folder}/snapshots"
    log_dir = f"{merge.folder}/arrived_files"
    if exists(spark, merge.progress_dir) and not exists(spark, log_dir):
        # A checkpoint created without an arrival log tracks the files directly and can only be resumed that way.
        log_dir = None
    unpack_snapshots(read_table(spark, data_dir, "snapshot_files"), landing_dir)
    return merge.drain(stream_snapshots(spark, landing_dir, log_dir)).selectExpr(
        *RESTORED_COLUMNS
    )
