"""Ad lifecycle: price history and spells on the market.

Both deduplicate to one row per ad and date before windowing, so partitions stay small even for heavily reposted ads.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from estateflow.catalog import job
from estateflow.operators.joins import join_summary
from estateflow.operators.listings import (
    filter_ad_posts,
    latest_dates,
    get_latest_posts,
    get_priced_posts,
    with_feed,
)
from estateflow.operators.ordering import over
from estateflow.schemas import AD_KEY, MARKET_KEY
from estateflow.sources.tables import read_table, read_tables
from estateflow.sources.versioned import publish_table

_AD_DATE_WINDOW = over(AD_KEY, ["date"])


def build_price_periods(listings: DataFrame) -> DataFrame:
    """Return one row per ad and period of constant price (SCD Type 2); ``valid_to`` is exclusive, null if current."""
    return (
        get_latest_posts(get_priced_posts(listings), per=["date"])
        .selectExpr(
            *AD_KEY,
            "date",
            "price_vnd",
            f"price_vnd - lag(price_vnd) {_AD_DATE_WINDOW} AS change_vnd",
        )
        .filter("change_vnd IS DISTINCT FROM 0")
        .selectExpr(
            *AD_KEY,
            f"row_number() {_AD_DATE_WINDOW} AS version",
            "date AS valid_from",
            f"lead(date) {_AD_DATE_WINDOW} AS valid_to",
            "price_vnd",
            "change_vnd",
        )
    )


@job
def ad_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each ad's asking price history as validity periods, with the change from the previous period."""
    return publish_table(
        build_price_periods(read_table(spark, data_dir, "listings")),
        output_dir,
        "ad_price_history",
    )


def build_market_spells(listings: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each ad's posts into one row per spell, where consecutive posts are at most ``max_gap_days`` apart.

    A spell is open if its last post is within ``max_gap_days`` of its feed's latest date.
    """
    spells = (
        filter_ad_posts(listings)
        .filter("date IS NOT NULL")
        .selectExpr(*AD_KEY, "date")
        .distinct()
        .selectExpr(
            "*",
            f"datediff(date, lag(date) {_AD_DATE_WINDOW}) > {max_gap_days} AS after_pause",
        )
        .selectExpr("*", f"count_if(after_pause) {_AD_DATE_WINDOW} AS spell")
        .groupBy(*AD_KEY, "spell")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("count(*) AS posts"),
        )
    )
    return join_summary(spells, latest_dates(listings), ["feed"]).selectExpr(
        *AD_KEY,
        "first_date",
        "last_date",
        "datediff(last_date, first_date) + 1 AS days_listed",
        "CAST(posts AS INT) AS posting_days",
        f"datediff(max_date, last_date) <= {max_gap_days} AS is_open",
    )


@job
def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ad's reposts into spells on the market, with their duration and whether they are still open."""
    return build_market_spells(read_table(spark, data_dir, "listings"))


def estimate_survival_curves(spells: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival estimate per market at each duration where a spell ended.

    A mean duration would be biased low because open spells have not ended yet. They are treated as right-censored:
    they count as ``at_risk`` for their observed duration, and never as ``ended``.
    """
    longest_first, shortest_first = (
        over(MARKET_KEY, [order]) for order in ("days_listed DESC", "days_listed")
    )
    return (
        with_feed(spells, feeds)
        .groupBy(*MARKET_KEY, "days_listed")
        .agg(expr("count(*) AS spells"), expr("count_if(NOT is_open) AS ended"))
        .selectExpr(
            *MARKET_KEY,
            "days_listed",
            f"sum(spells) {longest_first} AS at_risk",
            "ended",
        )
        .filter("ended > 0")
        .selectExpr(
            "*",
            f"if(ended = at_risk, 0, exp(sum(log1p(-ended / at_risk)) {shortest_first})) AS survival",
        )
    )


@job
def ad_survival_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of ads in each market that are still listed after a given number of days."""
    listings, feeds = read_tables(spark, data_dir, "listings", "feeds")
    return estimate_survival_curves(build_market_spells(listings), feeds)
