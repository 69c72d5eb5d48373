"""Streaming crawl metrics: hourly card counts, crawl sessions and timeout recoveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from estateflow.catalog import job
from estateflow.functions.dates import time_bucket_start
from estateflow.operators.cards import parse_card_fields
from estateflow.operators.cutoff import DAILY_CUTOFF
from estateflow.operators.joins import skew_safe_join
from estateflow.operators.ordering import over
from estateflow.schemas import LANE_KEY, PAGE_KEY
from estateflow.sources.tables import stream_table
from estateflow.streaming.runner import MicroBatch, TableStream

SESSION_PAUSE_SECONDS = 60
RECOVERY_SECONDS = 600

_HOUR_KEY = ("city", "hour_start")
_CARD_COUNTS = {
    "cards": "true",
    "fresh_cards": "date = run_date",
    "undated_cards": "date IS NULL",
}
_PAGE_KEY_SCHEMA = "feed string, run_date date, page_num int"


class HourlySupply(TableStream):
    """Maintains total, fresh and undated card counts per city and clock hour.

    Spark's state holds the set of card positions seen on each page. This deduplicates redelivered cards with
    one state entry per page rather than per card, and removes duplicates before the shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder)
        counts_schema = ", ".join(
            [
                "city string",
                "hour_start timestamp_ntz",
                *(f"{name} bigint" for name in _CARD_COUNTS),
            ]
        )
        self.result = self.table("hourly_supply", counts_schema, _HOUR_KEY)
        self.pages = self.table(
            "page_supply",
            f"{_PAGE_KEY_SCHEMA}, {counts_schema}",
            (*PAGE_KEY, *_HOUR_KEY),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        count_exprs = (
            expr(
                f"CAST(size(collect_set(if({condition}, card_pos, NULL))) AS BIGINT) AS {name}"
            )
            for name, condition in _CARD_COUNTS.items()
        )
        cards = parse_card_fields(stream).withColumn(
            "hour_start", time_bucket_start("fetched_at", 3600)
        )
        return cards.groupBy(*self.pages.keys).agg(*count_exprs)

    def update(self, batch: MicroBatch) -> None:
        previous_counts = batch.same_runs(self.pages).join(
            batch.rows, self.pages.keys, "left_semi"
        )
        totals = (
            batch.before(self.result)
            .join(batch.rows.select(*_HOUR_KEY).distinct(), list(_HOUR_KEY))
            .union(
                previous_counts.selectExpr(
                    *_HOUR_KEY, *(f"-{name}" for name in _CARD_COUNTS)
                )
            )
            .union(batch.rows.selectExpr(*_HOUR_KEY, *_CARD_COUNTS))
            .groupBy(*_HOUR_KEY)
            .agg(*(expr(f"sum({name}) AS {name}") for name in _CARD_COUNTS))
        )
        self.result.upsert(batch.number, totals)
        self.pages.upsert(batch.number, batch.rows)


@job
def stream_hourly_supply(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of crawled, fresh and undated cards for each city."""
    return HourlySupply(spark, output_dir).drain(
        stream_table(spark, data_dir, "raw_cards")
    )


class FetchStream(TableStream):
    """Base class for capture streams that use only fetch metadata and deduplicate against a log of processed fetches."""

    def __init__(self, spark: SparkSession, folder: str | None, log_name: str) -> None:
        super().__init__(spark, folder)
        schema = f"capture_id bigint, {_PAGE_KEY_SCHEMA}, fetched_at timestamp_ntz, is_timeout boolean"
        self.log = self.table(log_name, schema, ("capture_id",))

    def reduce(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "capture_id", *PAGE_KEY, "fetched_at", "html IS NULL AS is_timeout"
        ).distinct()

    def update(self, batch: MicroBatch) -> None:
        existing_fetches = batch.same_runs(self.log)
        new_fetches = batch.rows.join(existing_fetches, "capture_id", "left_anti")
        self.result.upsert(
            batch.number, self.revise(batch, new_fetches, existing_fetches)
        )
        self.log.merge(batch.number, new_fetches)

    def revise(
        self, batch: MicroBatch, new_fetches: DataFrame, existing_fetches: DataFrame
    ) -> DataFrame:
        """Recompute the result rows for all keys affected by ``new_fetches``."""
        raise NotImplementedError


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_PAUSE_SECONDS
) -> DataFrame:
    """Merge sessions in the same lane that overlap or are at most ``gap_seconds`` apart.

    Sessions starting in the same time bucket of that length always merge, so they are pre-aggregated. The
    window function then processes at most one row per bucket over a run's duration.
    """
    agg_exprs = [
        expr("min(started_at) AS started_at"),
        expr("max(ended_at) AS ended_at"),
        expr("sum(fetches) AS fetches"),
        expr("sum(timeouts) AS timeouts"),
        expr("max(max_page) AS max_page"),
    ]
    max_prior_end = f"max(ended_at) {over(LANE_KEY, ['slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING'])}"
    return (
        sessions.groupBy(
            *LANE_KEY, time_bucket_start("started_at", gap_seconds).alias("slot")
        )
        .agg(*agg_exprs)
        .selectExpr(
            "*",
            f"started_at > {max_prior_end} + INTERVAL '{gap_seconds}' SECOND AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) {over(LANE_KEY, ['slot'])} AS session")
        .groupBy(*LANE_KEY, "session")
        .agg(*agg_exprs)
        .drop("session")
    )


class CrawlSessions(FetchStream):
    """Sessionizes each lane's fetches by inactivity gap. A late-arriving capture can merge two sessions."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, "session_fetches")
        schema = """feed string, run_date date, lane int, started_at timestamp_ntz, ended_at timestamp_ntz,
                    fetches bigint, timeouts bigint, max_page int"""
        self.result = self.table("crawl_sessions", schema, LANE_KEY)

    def revise(
        self, batch: MicroBatch, new_fetches: DataFrame, existing_fetches: DataFrame
    ) -> DataFrame:
        new_sessions = DAILY_CUTOFF.with_lane(
            new_fetches.filter("page_num >= 1")
        ).selectExpr(
            *LANE_KEY,
            "fetched_at AS started_at",
            "fetched_at AS ended_at",
            "1L AS fetches",
            "CAST(is_timeout AS BIGINT) AS timeouts",
            "page_num AS max_page",
        )
        existing_sessions = batch.same_runs(self.result).join(
            new_sessions.select(*LANE_KEY).distinct(), list(LANE_KEY)
        )
        return merge_sessions(new_sessions.unionByName(existing_sessions))


@job
def stream_crawl_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each crawl lane's fetches to expose stalls and restarts."""
    return CrawlSessions(spark, output_dir).drain(
        stream_table(spark, data_dir, "page_snapshots")
    )


def match_recoveries(
    fetches: DataFrame, within_seconds: int = RECOVERY_SECONDS
) -> DataFrame:
    """Match each timed-out fetch to the next successful fetch of its page within ``within_seconds``, if any.

    To avoid a range join, fetches are grouped into time buckets of that length. Each success is also copied
    into the previous bucket, and a window in descending time order tracks the nearest following success.
    """
    interval = f"INTERVAL '{within_seconds}' SECOND"
    descending_window = over(
        [*PAGE_KEY, "slot"], ["fetched_at DESC", "is_timeout DESC"]
    )
    return (
        fetches.withColumn("slot", time_bucket_start("fetched_at", within_seconds))
        .withColumn(
            "slot",
            expr(
                f"explode(if(is_timeout, array(slot), array(slot, slot - {interval})))"
            ),
        )
        .selectExpr(
            "*",
            f"min(if(is_timeout, NULL, struct(fetched_at, capture_id))) {descending_window} AS next",
        )
        .filter("is_timeout")
        .selectExpr(
            "capture_id",
            *PAGE_KEY,
            f"if(next.fetched_at <= fetched_at + {interval}, next, NULL) AS retry",
        )
        .selectExpr(
            "* EXCEPT (retry)",
            "retry.capture_id AS recovery_id",
            "retry.fetched_at AS recovered_at",
        )
    )


class TimeoutRecovery(FetchStream):
    """Tracks each timed-out fetch and its successful retry, updating the match when either arrives late."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        super().__init__(spark, folder, "timeout_fetches")
        schema = f"capture_id bigint, {_PAGE_KEY_SCHEMA}, recovery_id bigint, recovered_at timestamp_ntz"
        self.result = self.table("timeouts", schema, ("capture_id",))

    def revise(
        self, batch: MicroBatch, new_fetches: DataFrame, existing_fetches: DataFrame
    ) -> DataFrame:
        page_history = skew_safe_join(
            existing_fetches, new_fetches.select(*PAGE_KEY).distinct(), PAGE_KEY
        )
        return match_recoveries(new_fetches.unionByName(page_history))


@job
def stream_timeout_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each timed-out fetch to its first successful retry within ten minutes, or to nulls if there is none."""
    return TimeoutRecovery(spark, output_dir).drain(
        stream_table(spark, data_dir, "page_snapshots")
    )
