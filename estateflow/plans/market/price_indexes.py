"""Price indexes that control for changes in the listing mix over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from estateflow.catalog import job
from estateflow.operators.joins import skew_safe_join
from estateflow.operators.levels import fit_levels
from estateflow.operators.listings import (
    get_latest_posts,
    priced,
    get_priced_posts,
    with_feed,
)
from estateflow.operators.ordering import over
from estateflow.plans.market.prices import with_district_median
from estateflow.schemas import AD_KEY, MARKET_KEY
from estateflow.sources.tables import read_tables
from estateflow.workspace import materialize


def build_repeat_sales_index(
    listings: DataFrame, feeds: DataFrame, max_factor: int = 2
) -> DataFrame:
    """Build a repeat-sales index (Bailey, Muth and Nourse, 1963) for each market, with base 100 in its first month.

    Each pair of an ad's successive priced months is one observation, unless the price changed by a factor of more
    than ``max_factor``.
    """
    posts = get_priced_posts(listings).selectExpr("*", "trunc(date, 'month') AS month")
    month_window = over(AD_KEY, ["month"])
    month_pairs = (
        get_latest_posts(posts, per=["month"])
        .selectExpr(
            "*",
            f"lead(month) {month_window} AS later_month",
            f"lead(price_vnd) {month_window} AS later_vnd",
        )
        .filter(
            f"later_vnd <= {max_factor} * price_vnd AND price_vnd <= {max_factor} * later_vnd"
        )
        .selectExpr(
            "feed",
            "month",
            "later_month",
            "ln(later_vnd / price_vnd) AS change",
            "1 AS weight",
        )
    )
    return (
        fit_levels(with_feed(month_pairs, feeds), MARKET_KEY)
        .selectExpr("*", "min(month) OVER (PARTITION BY deal, city) AS first_month")
        .filter("anchor = first_month")
        .selectExpr(
            *MARKET_KEY,
            "month",
            "100 * exp(level) AS price_index",
            "CAST(weight AS BIGINT) AS pair_count",
        )
    )


@job
def repeat_ad_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monthly price index for each deal type and city from reposted ads."""
    return build_repeat_sales_index(*read_tables(spark, data_dir, "listings", "feeds"))


def smooth_prices(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Fit log unit prices with two-way fixed effects: one per location (feed, address) and one per market and month.

    The fit is exact and needs no iteration. Eliminating the location effects from the normal equations leaves a
    system in the month effects alone: each location contributes the pairwise differences between its monthly means,
    weighted by listing count. A location's effect is then its mean residual.
    """
    inliers = with_district_median(priced(listings, feeds), ["feed"]).filter(
        "side IS NULL"
    )
    monthly_means = inliers.groupBy(
        *MARKET_KEY, "feed", "address", expr("trunc(date, 'month') AS month")
    ).agg(expr("count(*) AS n"), expr("avg(ln(unit_price)) AS mean"))
    monthly_means = materialize(monthly_means, "cells")
    month_pairs = (
        monthly_means.groupBy(*MARKET_KEY, "feed", "address")
        .agg(
            expr("sort_array(collect_list(struct(month, n, mean))) AS months"),
            expr("sum(n) AS total"),
        )
        .selectExpr("*", "posexplode(months) AS (at, earlier)")
        .selectExpr(
            "* EXCEPT (months)", "explode(slice(months, at + 2, size(months))) AS later"
        )
        .selectExpr(
            *MARKET_KEY,
            "earlier.month",
            "later.month AS later_month",
            "later.mean - earlier.mean AS change",
            "earlier.n / total * later.n AS weight",
        )
    )
    month_effects = fit_levels(month_pairs, MARKET_KEY).drop("anchor", "weight")
    location_window = "OVER (PARTITION BY feed, address)"
    return (
        skew_safe_join(monthly_means, month_effects, [*MARKET_KEY, "month"], "left")
        .fillna(0, ["level"])
        .selectExpr(
            "feed",
            "address",
            "month",
            "n AS listing_count",
            f"exp(level + sum(n * (mean - level)) {location_window} / sum(n) {location_window}) AS fitted_unit_price",
        )
    )


@job
def smoothed_district_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth monthly prices for locations with few listings, using location and month fixed effects."""
    return smooth_prices(*read_tables(spark, data_dir, "listings", "feeds"))
