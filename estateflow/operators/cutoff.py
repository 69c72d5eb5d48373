"""Cutoff rules that determine which cards a load keeps.

The site serves a feed newest first, and the crawler reads it in *lanes*: with two lanes, one reads the odd pages
and the other the even pages. A feed's initial load keeps every card. An incremental load keeps the cards before
each lane's first *stop card*: a card from a main city whose date differs from the run date. Cards from other cities
never stop a lane, because the site interleaves their old listings with new ones.

This is a take-while, not a filter. It is computed by aggregating each lane's minimum stop position, so a
lane of any length is distributed across all tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from estateflow.operators.cards import (
    CARD_ORDINAL,
    deduplicate_cards,
    normalize_raw_cards,
)
from estateflow.operators.joins import join_summary
from estateflow.schemas import LANE_KEY, RUN_KEY

# Cities whose stale cards stop a lane. The spelling must match the site exactly.
MAIN_CITIES = ("Hà Nội", "Hồ Chí Minh")

BEFORE_STOP = f"coalesce({CARD_ORDINAL} < stop_ordinal, true)"


@dataclass(frozen=True)
class Cutoff:
    """Cutoff policy: the number of lanes per run and the cities whose cards can stop a lane."""

    lanes: int = 2
    cities: Sequence[str] = MAIN_CITIES

    def __post_init__(self) -> None:
        if self.lanes < 1:
            raise ValueError("a run needs at least one lane")

    def with_lane(self, pages: DataFrame) -> DataFrame:
        return pages.selectExpr("*", f"pmod(page_num - 1, {self.lanes}) AS lane")

    def flag_stops(self, cards: DataFrame) -> DataFrame:
        """Add ``lane`` and ``is_stop`` to parsed cards. Undated cards are never stop cards."""
        is_stale = expr("coalesce(date <> run_date, false)")
        return self.with_lane(cards).withColumn(
            "is_stop", is_stale & col("city").isin(*self.cities)
        )

    def apply(self, raw_cards: DataFrame) -> DataFrame:
        """Return the dated cards before each lane's first stop card, parsed, deduplicated and with their ``lane``."""
        flagged = self.flag_stops(
            normalize_raw_cards(raw_cards).filter("date IS NOT NULL")
        )
        return deduplicate_cards(
            with_first_stop(flagged).filter(BEFORE_STOP).drop("is_stop", "stop_ordinal")
        )

    def decide(self, cards: DataFrame) -> DataFrame:
        """Add ``lane``, ``is_stop``, ``is_before_stop`` and an ``outcome`` of 'kept', 'cut' or 'rejected'.

        Expects the columns from ``flag_invalid_cards`` and the run's ``is_initial``. Rejected cards and
        cards in an initial load never stop a lane.
        """
        is_rejected = "if(is_initial, rejects_first_load, reject_reason IS NOT NULL)"
        can_stop = expr("is_stop AND NOT is_initial AND reject_reason IS NULL")
        flagged = self.flag_stops(cards).withColumn("is_stop", can_stop)
        return with_first_stop(flagged).selectExpr(
            "* EXCEPT (stop_ordinal)",
            f"{BEFORE_STOP} AS is_before_stop",
            f"CASE WHEN {is_rejected} THEN 'rejected' WHEN {BEFORE_STOP} THEN 'kept' ELSE 'cut' END AS outcome",
        )


DAILY_CUTOFF = Cutoff()


def find_first_stops(cards: DataFrame, lane_key: Sequence[str] = LANE_KEY) -> DataFrame:
    """Return the position of the first stop card as ``stop_ordinal``, for each lane that has one."""
    return (
        cards.filter("is_stop")
        .groupBy(*lane_key)
        .agg(expr(f"min({CARD_ORDINAL}) AS stop_ordinal"))
    )


def with_first_stop(cards: DataFrame, lane_key: Sequence[str] = LANE_KEY) -> DataFrame:
    """Add the lane's ``stop_ordinal`` to each card, or null if the lane has no stop card."""
    return join_summary(cards, find_first_stops(cards, lane_key), lane_key, "left")


def with_load_mode(
    runs: DataFrame, cards: DataFrame, dated_feeds: DataFrame, loaded: str = "true"
) -> DataFrame:
    """Add ``is_initial`` to runs: true if the feed's table has no dated rows when the run is loaded.

    ``dated_feeds`` lists the feeds that already have dated rows. Runs are loaded in date order, so the first with
    ``brings_date`` ends the feed's initial loads; runs that fail the ``loaded`` predicate never set it. The window
    covers a feed's runs, at most one per day. ``card_rows`` is each run's row count in ``cards``.
    """
    has_valid_card = expr("bool_or(reject_reason IS NULL) AS sound")
    run_stats = cards.groupBy(*RUN_KEY).agg(expr("count(*) AS cards"), has_valid_card)
    prior_runs_window = "OVER (PARTITION BY feed ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        runs.join(run_stats, list(RUN_KEY), "left")
        .join(dated_feeds.selectExpr("feed", "true AS was_dated"), "feed", "left")
        .selectExpr(
            "*",
            "coalesce(cards, 0) AS card_rows",
            f"sound IS TRUE AND {loaded} AS brings_date",
        )
        .selectExpr(
            "*",
            f"was_dated IS NULL AND count_if(brings_date) {prior_runs_window} = 0 AS is_initial",
        )
        .drop("cards", "sound", "was_dated")
    )
