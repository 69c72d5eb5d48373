"""Capture and extraction coverage metrics for each crawl run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from estateflow.catalog import job
from estateflow.operators.cards import (
    CARD_SELECTOR,
    CARD_LAYOUT,
    captured_cards,
    get_page_counts,
    with_page_block,
)
from estateflow.operators.extraction import find_records
from estateflow.operators.ordering import with_lag_and_lead
from estateflow.schemas import CARD_FIELDS, PAGE_KEY, RUN_KEY
from estateflow.sources.tables import read_captures, read_table


def measure_coverage(captures: DataFrame) -> DataFrame:
    """Count fetches, timeouts, pages and cards per run, and compute coverage of the site's reported page count."""
    results = find_records(
        captures.filter("page_num >= 1"), CARD_SELECTOR, {"day": CARD_LAYOUT["day"]}
    )
    return captures.sparkSession.sql(
        """
        WITH fetches AS (
            SELECT DISTINCT feed, run_date, page_num, capture_id, fetched_at, array_size(records) AS cards
            FROM {results}
        ), pages AS (
            SELECT feed, run_date, page_num, count(*) AS fetches, count_if(cards IS NULL) AS timeouts,
                   max_by(cards, struct(fetched_at, capture_id)) FILTER (WHERE cards IS NOT NULL) AS cards
            FROM fetches GROUP BY feed, run_date, page_num
        ), runs AS (
            SELECT feed, run_date, sum(fetches) AS fetches, sum(timeouts) AS timeouts,
                   count(cards) AS pages_read, count_if(cards = 0) AS empty_pages,
                   coalesce(sum(cards), 0) AS cards
            FROM (SELECT * FROM pages UNION ALL SELECT feed, run_date, page_num, 0, 0, NULL FROM {landings})
            GROUP BY feed, run_date
        )
        SELECT *, try_divide(pages_read, total_pages) AS coverage
        FROM runs LEFT JOIN {totals} USING (feed, run_date)
        """,
        results=results,
        landings=captures.filter("page_num < 1"),
        totals=get_page_counts(captures),
    )


@job
def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the expected, read, failed and empty page counts and the card count for each run."""
    return measure_coverage(read_captures(spark, data_dir))


def find_page_gaps(cards: DataFrame) -> DataFrame:
    """Return the page ranges with no cards, between page 1 and each run's highest page number."""
    pages = with_page_block(cards.filter("page_num >= 1").select(*PAGE_KEY).distinct())
    return (
        with_lag_and_lead(pages, RUN_KEY, ["page_block"], ["page_num"], "page_num")
        .selectExpr(
            *RUN_KEY,
            "coalesce(previous_page_num, 0) + 1 AS first_page",
            "page_num - 1 AS last_page",
        )
        .filter("first_page <= last_page")
        .selectExpr("*", "last_page - first_page + 1 AS page_count")
    )


@job
def missing_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report page gaps within each run, which resuming from the lane's cursor would not refetch."""
    return find_page_gaps(read_table(spark, data_dir, "raw_cards"))


def measure_fill_rates(cards: DataFrame) -> DataFrame:
    """Count total cards (``cards``) and non-empty values (``filled``) for each run and field."""
    filled_counts = (
        expr(f"count_if({field} <> '') AS {field}") for field in CARD_FIELDS
    )
    run_counts = cards.groupBy(*RUN_KEY).agg(expr("count(*) AS cards"), *filled_counts)
    return run_counts.unpivot([*RUN_KEY, "cards"], list(CARD_FIELDS), "field", "filled")


def find_fill_drift(cards: DataFrame) -> DataFrame:
    """Compare fill rates with the feed's previous run, flagging drops of more than half as ``drifted``."""
    lag_expr = "lag(struct(filled, cards)) OVER (PARTITION BY feed, field ORDER BY run_date) AS previous"
    return (
        measure_fill_rates(cards)
        .selectExpr("*", lag_expr)
        .selectExpr(
            *RUN_KEY,
            "field",
            "cards",
            "filled",
            "filled / cards AS fill_rate",
            "previous.filled / previous.cards AS previous_rate",
            "coalesce(2BD * filled * previous.cards < 1BD * previous.filled * cards, false) AS drifted",
        )
    )


@job
def field_fill_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect site layout changes from sudden drops in field fill rates between runs."""
    return find_fill_drift(captured_cards(read_captures(spark, data_dir)))
