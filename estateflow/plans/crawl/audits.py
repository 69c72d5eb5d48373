"""Audits of crawled cards: cutoff losses, duplicates, out-of-order cards and changes between runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from estateflow.catalog import job
from estateflow.operators.cards import CARD_ORDINAL, get_unique_cards, with_page_block
from estateflow.operators.cutoff import BEFORE_STOP, DAILY_CUTOFF, with_first_stop
from estateflow.operators.joins import skew_safe_join, join_summary
from estateflow.operators.ordering import with_row_number, with_lag_and_lead
from estateflow.schemas import CARD_FIELDS, CARD_KEY, PAGE_KEY, RUN_KEY
from estateflow.sources.tables import read_table
from estateflow.workspace import materialize


def compare_lane_counts(
    cards: DataFrame, lane_counts: Sequence[int] = (1, 2, 4)
) -> DataFrame:
    """Simulate the cutoff per run and lane count, counting cards kept, stale cards kept and fresh cards lost."""
    scenarios = (
        materialize(
            DAILY_CUTOFF.flag_stops(cards).selectExpr(*CARD_KEY, "date", "is_stop"),
            "cards",
        )
        .withColumn("lanes", explode(lit(list(lane_counts))))
        .withColumn("lane", expr("pmod(page_num - 1, lanes)"))
    )
    return (
        with_first_stop(scenarios, [*RUN_KEY, "lanes", "lane"])
        .groupBy(*RUN_KEY, "lanes")
        .agg(
            expr(
                f"CAST(count_if({CARD_ORDINAL} = stop_ordinal) AS INT) AS stopped_lanes"
            ),
            expr(f"count_if({BEFORE_STOP} AND date IS NOT NULL) AS kept"),
            expr(f"count_if({BEFORE_STOP} AND date <> run_date) AS stale_kept"),
            expr(f"count_if(NOT {BEFORE_STOP} AND date = run_date) AS fresh_lost"),
        )
    )


@job
def cutoff_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fresh cards the cutoff drops and the stale cards it keeps with one, two and four lanes."""
    return compare_lane_counts(
        get_unique_cards(read_table(spark, data_dir, "raw_cards"))
    )


def find_duplicate_cards(cards: DataFrame) -> DataFrame:
    """Return duplicates of titled cards within a run, with their copy number and the first occurrence's position."""
    content_key = [*RUN_KEY, *CARD_FIELDS]
    titled_cards = cards.filter("title <> ''")
    duplicate_groups = (
        titled_cards.groupBy(*content_key)
        .agg(
            expr("count(*) AS copies"), expr("min(struct(page_num, card_pos)) AS first")
        )
        .filter("copies > 1")
    )
    # From here on, key each group by the position of its first card instead of all its text columns.
    occurrences = skew_safe_join(
        titled_cards, duplicate_groups, content_key
    ).selectExpr(
        *CARD_KEY,
        "first.page_num AS first_page",
        "first.card_pos AS first_pos",
        "title",
    )
    occurrences = with_page_block(materialize(occurrences, "copies"))
    group_key = [*RUN_KEY, "first_page", "first_pos"]
    return (
        with_row_number(
            occurrences, group_key, ["page_block"], ["page_num", "card_pos"], "copy_no"
        )
        .filter("copy_no > 1")
        .selectExpr(
            *CARD_KEY, "CAST(copy_no AS INT)", "first_page", "first_pos", "title"
        )
    )


@job
def repeated_cards_in_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cards that appear more than once in a run, e.g. when new ads push them onto the next page."""
    return find_duplicate_cards(
        get_unique_cards(read_table(spark, data_dir, "raw_cards"))
    )


def find_duplicate_pages(cards: DataFrame) -> DataFrame:
    """Return pages that list the same cards, in the same order, as a lower-numbered page in the same run.

    Pages are compared by a SHA-256 digest of their cards, so that their text is shuffled only once.
    """
    sorted_cards = "sort_array(collect_list(struct(card_pos, array(title, location, price, area) AS card))).card"
    pages = cards.groupBy(*PAGE_KEY).agg(
        expr(f"unhex(sha2(to_json({sorted_cards}), 256)) AS digest"),
        expr("CAST(count(*) AS INT) AS card_count"),
    )
    pages = materialize(pages, "page_digests")
    duplicate_groups = (
        pages.groupBy(*RUN_KEY, "digest")
        .agg(expr("min(page_num) AS same_as_page"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    duplicates = skew_safe_join(pages, duplicate_groups, [*RUN_KEY, "digest"]).filter(
        "page_num > same_as_page"
    )
    return duplicates.selectExpr(*PAGE_KEY, "same_as_page", "card_count")


@job
def repeated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report result pages for which the site served another page's cards, so they can be refetched."""
    return find_duplicate_pages(
        get_unique_cards(read_table(spark, data_dir, "raw_cards"))
    )


def find_out_of_order_cards(cards: DataFrame) -> DataFrame:
    """Return dated cards that are 'older' or 'newer' than both the previous and next dated cards in the run."""
    flagged_cards = materialize(
        DAILY_CUTOFF.flag_stops(cards).selectExpr(*CARD_KEY, "date", "is_stop"), "cards"
    )
    dated_cards = with_page_block(flagged_cards.filter("date IS NOT NULL"))
    finding = """CASE WHEN date < previous_date AND date < next_date THEN 'older'
                      WHEN date > previous_date AND date > next_date THEN 'newer' END AS finding"""
    return (
        with_lag_and_lead(
            dated_cards, RUN_KEY, ["page_block"], ["page_num", "card_pos"], "date"
        )
        .selectExpr(*CARD_KEY, finding, "date", "previous_date", "next_date", "is_stop")
        .filter("finding IS NOT NULL")
    )


@job
def out_of_order_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pinned and bumped cards that break the newest-first order, and whether each would stop a lane."""
    return find_out_of_order_cards(
        get_unique_cards(read_table(spark, data_dir, "raw_cards"))
    )


def compare_runs(raw_cards: DataFrame) -> DataFrame:
    """Return ads that 'appeared', 'vanished' or were 'repriced' in each run relative to the feed's previous run.

    Each ad is emitted twice, as the new record for its own run and as the old record for the next run, so a
    single aggregation can compare the two.
    """
    run_window = "OVER (PARTITION BY feed ORDER BY run_date)"
    runs = (
        raw_cards.select(*RUN_KEY)
        .distinct()
        .selectExpr(
            "*",
            f"lag(run_date) {run_window} AS run_before",
            f"lead(run_date) {run_window} AS run_after",
        )
    )
    ad_key = ["title", "location", "area"]
    cards = raw_cards.filter("title <> ''").fillna("", CARD_FIELDS)
    stack_expr = "stack(2, run_date, run_before, true, run_after, run_date, false) AS (run_date, previous_run, is_new)"
    return (
        join_summary(cards, runs, RUN_KEY)
        .selectExpr("feed", *ad_key, "price", f"{CARD_ORDINAL} AS ordinal", stack_expr)
        .filter("run_date IS NOT NULL AND previous_run IS NOT NULL")
        .groupBy(*RUN_KEY, *ad_key, "previous_run")
        .agg(
            expr("min_by(price, ordinal) FILTER (WHERE NOT is_new) AS old_price"),
            expr("min_by(price, ordinal) FILTER (WHERE is_new) AS new_price"),
        )
        .filter("old_price IS DISTINCT FROM new_price")
        .selectExpr(
            "* EXCEPT (old_price, new_price)",
            """CASE WHEN old_price IS NULL THEN 'appeared' WHEN new_price IS NULL THEN 'vanished'
                    ELSE 'repriced' END AS change""",
            "old_price",
            "new_price",
        )
    )


@job
def run_over_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ads that were added, removed or repriced between consecutive runs of a feed."""
    return compare_runs(read_table(spark, data_dir, "raw_cards"))
