"""Approximate aggregations using sketches: fixed-size summaries that are built per partition and then merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, map_from_arrays, percentile_approx

from estateflow.catalog import job
from estateflow.operators.listings import (
    filter_ad_posts,
    build_market_calendar,
    with_feed,
)
from estateflow.operators.numbers import with_numeric_columns
from estateflow.schemas import AD_KEY, MARKET_KEY
from estateflow.sources.tables import read_table, read_tables
from estateflow.sources.versioned import publish_table
from estateflow.workspace import materialize

# HyperLogLog with 2^14 registers takes 16 KB at most and has a standard error of about 0.8%.
SKETCH_BITS = 14
# A quantile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def sketch_ads(listings: DataFrame, feeds: DataFrame, period_expr: str) -> DataFrame:
    """Compute ``listing_count`` and an HLL sketch of distinct ads per market and ``period_expr`` (SQL on ``date``)."""
    posts = with_feed(filter_ad_posts(listings).filter("date IS NOT NULL"), feeds)
    return posts.groupBy(*MARKET_KEY, expr(period_expr)).agg(
        expr("count(*) AS listing_count"),
        expr(f"hll_sketch_agg(xxhash64({', '.join(AD_KEY)}), {SKETCH_BITS}) AS ads"),
    )


def merge_monthly_sketches(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct ads by month, year and all time using only the monthly sketches."""
    periods = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period"
    return (
        monthly_sketches.selectExpr("*", periods)
        .groupBy(*MARKET_KEY, "period")
        .agg(
            expr("sum(listing_count) AS listing_count"),
            expr("hll_sketch_estimate(hll_union_agg(ads)) AS ad_estimate"),
        )
    )


@job
def approx_distinct_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly sketches of each market's ads, and estimate distinct ads by month, year and all time."""
    monthly_sketches = sketch_ads(
        *read_tables(spark, data_dir, "listings", "feeds"),
        "trunc(date, 'month') AS month",
    )
    return merge_monthly_sketches(
        publish_table(monthly_sketches, output_dir, "monthly_ad_sketches")
    )


def estimate_stock(
    listings: DataFrame, feeds: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct ads in each day's trailing window, exploding daily sketches rather than listings."""
    daily_sketches = materialize(sketch_ads(listings, feeds, "date"), "daily_sketches")
    rolling_counts = (
        daily_sketches.selectExpr(
            *MARKET_KEY,
            "ads",
            f"explode(sequence(date, date + {window_days - 1})) AS date",
        )
        .groupBy(*MARKET_KEY, "date")
        .agg(expr("hll_sketch_estimate(hll_union_agg(ads)) AS active_estimate"))
    )
    return (
        build_market_calendar(daily_sketches)
        .join(rolling_counts, [*MARKET_KEY, "date"], "left")
        .fillna(0)
    )


@job
def approx_active_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each market's daily inventory: the distinct ads posted in the last 30 days."""
    return estimate_stock(*read_tables(spark, data_dir, "listings", "feeds"))


def estimate_price_quantiles(
    listings: DataFrame,
    feeds: DataFrame,
    percentiles: Sequence[int] = (1, 10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Compute approximate asking price percentiles per market and year."""
    parsed_listings = with_numeric_columns(
        with_feed(listings.filter("date IS NOT NULL"), feeds), "price_vnd"
    )
    prices = percentile_approx(
        "price_vnd", [percentile / 100 for percentile in percentiles], RANK_ACCURACY
    )
    return (
        parsed_listings.filter("price_vnd IS NOT NULL")
        .groupBy(*MARKET_KEY, expr("year(date) AS year"))
        .agg(
            expr("count(*) AS listing_count"),
            map_from_arrays(lit(list(percentiles)), prices).alias("prices"),
        )
        .selectExpr("*", "explode(prices) AS (percent, price_estimate)")
        .selectExpr(*MARKET_KEY, "year", "percent", "listing_count", "price_estimate")
    )


@job
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of asking prices for each deal type, city and year."""
    return estimate_price_quantiles(*read_tables(spark, data_dir, "listings", "feeds"))


def find_frequent_titles(listings: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return every title whose share of titled listings is at least ``min_support``, and none below half of that.

    Each input partition is reduced to the top k of a frequent-items sketch, sized so that a title's summed frequency
    is accurate to within ``min_support / 4``. The long tail of rare titles is never shuffled.
    """
    top_k = expr(
        f"approx_top_k(title, {round(8 / min_support)}, {round(32 / min_support)}) AS top"
    )
    titles = listings.filter("title <> ''").selectExpr(
        "title", "spark_partition_id() AS part"
    )
    partition_counts = materialize(
        titles.groupBy("part").agg(expr("count(*) AS titled"), top_k), "top_titles"
    )
    (total,) = partition_counts.selectExpr("coalesce(sum(titled), 0)").first()
    return (
        partition_counts.selectExpr("inline(top) AS (title, count)")
        .groupBy("title")
        .agg(expr("sum(count) AS count_estimate"))
        .filter(f"count_estimate >= {0.75 * min_support * total}D")
    )


@job
def approx_frequent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find boilerplate titles that are too common in the store to identify a property."""
    return find_frequent_titles(read_table(spark, data_dir, "listings"))
