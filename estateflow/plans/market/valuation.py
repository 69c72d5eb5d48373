"""Valuation of listings and new cards based on recent listings in the same district."""

from pyspark.sql import DataFrame, SparkSession

from estateflow.catalog import job
from estateflow.operators.comparables import ComparableSearch
from estateflow.operators.cutoff import DAILY_CUTOFF
from estateflow.operators.joins import skew_safe_join, join_summary
from estateflow.operators.listings import filter_located_listings, priced
from estateflow.operators.numbers import with_numeric_columns
from estateflow.operators.quantiles import exact_quantiles
from estateflow.schemas import CARD_KEY, PLACE_KEY
from estateflow.sources.tables import read_tables
from estateflow.workspace import materialize


def value_by_comparables(
    listings: DataFrame, feeds: DataFrame, search: ComparableSearch | None = None
) -> DataFrame:
    """Estimate the value of each listing with a location and area from the recent listings closest in size."""
    eligible = with_numeric_columns(
        filter_located_listings(listings, feeds), "area_m2", "exact_area", "unit_price"
    ).filter("area_m2 IS NOT NULL")
    place_expr = f"to_json(array({', '.join(PLACE_KEY)})) AS place"
    return (search or ComparableSearch()).value(
        eligible.fillna("", ["title"]).selectExpr("*", place_expr)
    )


@job
def comparable_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each listing using the five listings closest in size from its district in the last 90 days."""
    return value_by_comparables(*read_tables(spark, data_dir, "listings", "feeds"))


def compare_cards_to_median(
    cards: DataFrame, listings: DataFrame, feeds: DataFrame, days: int = 90
) -> DataFrame:
    """Compare each priced card's unit price with its location's median over the ``days`` before its run date.

    The median is computed once per location and run date, which avoids joining cards directly to listings.
    """
    group_keys = [*PLACE_KEY, "run_date"]
    cards = materialize(
        priced(cards.drop("city"), feeds).selectExpr(
            *CARD_KEY, *PLACE_KEY, "unit_price"
        ),
        "cards",
    )
    lookback_dates = (
        cards.select(*group_keys)
        .distinct()
        .selectExpr("*", f"explode(sequence(run_date - {days}, run_date - 1)) AS date")
    )
    # Literal date bounds can be pushed down to the scan, skipping years of listings outside the lookback range.
    start_date, end_date = cards.selectExpr(
        f"min(run_date) - {days}", "max(run_date) - 1"
    ).first()
    recent = priced(
        listings.filter(listings["date"].between(start_date, end_date)), feeds
    )
    prices = skew_safe_join(
        recent.groupBy(*PLACE_KEY, "date", "unit_price").count(),
        lookback_dates,
        [*PLACE_KEY, "date"],
    )
    medians = exact_quantiles(
        prices,
        group_keys,
        "unit_price",
        {"market_median": 0.5},
        "market_count",
        weight="count",
    )
    return join_summary(cards, medians, group_keys, "left").selectExpr(
        *CARD_KEY,
        "unit_price",
        "coalesce(market_count, 0) AS market_count",
        "market_median",
        "unit_price / market_median AS premium",
    )


@job
def new_card_market_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each newly loaded card with its district's median price over the 90 days before the run."""
    raw_cards, listings, feeds = read_tables(
        spark, data_dir, "raw_cards", "listings", "feeds"
    )
    return compare_cards_to_median(DAILY_CUTOFF.apply(raw_cards), listings, feeds)
