"""Build the crawl frontier for each run and find the pending pages of interrupted runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from estateflow.catalog import job
from estateflow.functions.feeds import landing_url, page_url
from estateflow.operators.cards import (
    captured_cards,
    flag_invalid_cards,
    parse_card_fields,
    get_page_counts,
)
from estateflow.operators.cutoff import DAILY_CUTOFF, Cutoff, with_load_mode
from estateflow.operators.joins import skew_safe_join
from estateflow.operators.listings import latest_dates
from estateflow.schemas import LANE_KEY, PAGE_KEY, RUN_KEY
from estateflow.session import task_count
from estateflow.sources.tables import read_captures, read_table, read_tables
from estateflow.sources.versioned import publish_table
from estateflow.workspace import materialize

# Page numbers are generated in ranges of this size, so that very large runs are spread across tasks.
PAGES_PER_RANGE = 10_000


def get_run_totals(captures: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return every captured run with its ``landing_url`` and ``total_pages``, each null if unknown."""
    runs = (
        captures.select(*RUN_KEY)
        .distinct()
        .join(get_page_counts(captures), list(RUN_KEY), "left")
    )
    url = landing_url("url_template").alias("landing_url")
    return runs.join(feeds, "feed", "left").select(*RUN_KEY, url, "total_pages")


@job
def landing_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's result page count, parsed from its landing page's pagination."""
    return get_run_totals(
        read_captures(spark, data_dir), read_table(spark, data_dir, "feeds")
    )


def plan_pages(
    page_counts: DataFrame, feeds: DataFrame, cutoff: Cutoff = DAILY_CUTOFF
) -> DataFrame:
    """Generate pages 1 to ``total_pages``, with ``lane`` and ``url``, for each run of a configured feed."""
    pages = (
        page_counts.filter("total_pages >= 1")
        .join(feeds.select("feed", "url_template"), "feed")
        .selectExpr(
            "*", f"explode(sequence(1, total_pages, {PAGES_PER_RANGE})) AS start"
        )
        .repartition(task_count(page_counts.sparkSession), *RUN_KEY, "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {PAGES_PER_RANGE - 1}, total_pages))) AS page_num",
        )
    )
    url = page_url("url_template", col("page_num")).alias("url")
    return cutoff.with_lane(pages).select(*PAGE_KEY, "lane", url)


@job
def page_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result pages to fetch for each run, with their lane and URL."""
    return plan_pages(
        get_page_counts(read_captures(spark, data_dir)),
        read_table(spark, data_dir, "feeds"),
    )


def get_lane_progress(
    captures: DataFrame, listings: DataFrame, cutoff: Cutoff = DAILY_CUTOFF
) -> DataFrame:
    """Return whether each lane with cards ended at a stop card and, if not, its last page that yields a listing.

    An unfinished lane keeps every card that is valid for its load mode. A single aggregation over the cards
    therefore covers both modes, and the load mode is then resolved from the lane-level aggregates.
    """
    cards = flag_invalid_cards(
        parse_card_fields(
            captured_cards(captures, ["location", "bedrooms", "toilets", "day"])
        )
    )
    lanes = (
        cutoff.flag_stops(cards)
        .groupBy(*LANE_KEY)
        .agg(
            expr(
                "max(page_num) FILTER (WHERE NOT rejects_first_load) AS first_load_cursor"
            ),
            expr(
                "max(page_num) FILTER (WHERE reject_reason IS NULL) AS later_load_cursor"
            ),
            expr("bool_or(is_stop AND reject_reason IS NULL) AS has_stop"),
            expr(
                "if(bool_or(reject_reason IS NULL), NULL, 'no_sound_card') AS reject_reason"
            ),
        )
    )
    lanes = materialize(lanes, "lanes")
    watermarks = latest_dates(listings).filter("max_date IS NOT NULL")
    return lanes.join(
        with_load_mode(lanes.select(*RUN_KEY).distinct(), lanes, watermarks),
        list(RUN_KEY),
    ).selectExpr(
        *LANE_KEY,
        "if(is_initial, first_load_cursor, later_load_cursor) AS cursor_page",
        "has_stop AND NOT is_initial AS is_finished",
    )


def find_unfetched_pages(
    captures: DataFrame,
    feeds: DataFrame,
    listings: DataFrame,
    cutoff: Cutoff = DAILY_CUTOFF,
) -> DataFrame:
    """Return the planned pages past the cursor of each lane that has not ended at a stop card."""
    frontier = plan_pages(get_page_counts(captures), feeds, cutoff)
    return (
        skew_safe_join(
            frontier, get_lane_progress(captures, listings, cutoff), LANE_KEY, "left"
        )
        .filter("is_finished IS NOT TRUE AND page_num > coalesce(cursor_page, 0)")
        .selectExpr(*PAGE_KEY, "lane", "coalesce(cursor_page, 0) AS cursor_page", "url")
    )


@job
def pending_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fetcher's work queue: the pending pages in the unfinished lanes of interrupted runs."""
    pending = find_unfetched_pages(
        read_captures(spark, data_dir),
        *read_tables(spark, data_dir, "feeds", "listings"),
    )
    return publish_table(pending, output_dir, "pending_pages")
