"""Listing supply metrics by location, date and author, and overlap between feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lower

from estateflow.catalog import job
from estateflow.functions.text import strip
from estateflow.operators.joins import skew_safe_join
from estateflow.operators.listings import (
    filter_ad_posts,
    build_market_calendar,
    with_feed,
)
from estateflow.operators.numbers import with_numeric_columns
from estateflow.operators.ordering import top_per_group
from estateflow.operators.overlap import count_shared_items
from estateflow.schemas import AD_KEY, MARKET_KEY
from estateflow.sources.tables import read_table, read_tables
from estateflow.workspace import materialize


def roll_up_supply(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Aggregate supply at the deal, city and district levels.

    Each ad belongs to exactly one district, so distinct ad counts are computed per district and summed for the
    higher levels.
    """
    enriched_listings = with_feed(listings, feeds).fillna("", ["address", "area"])
    return listings.sparkSession.sql(
        """
        WITH ads AS (
            SELECT deal, city, address, title, count(*) AS listings,
                   count_if(price_basis = 'negotiable') AS negotiable,
                   sum(CAST(price_vnd AS DOUBLE)) FILTER (WHERE area_m2 IS NOT NULL) AS money,
                   sum(area_m2) FILTER (WHERE price_vnd IS NOT NULL) AS floor_area
            FROM {rows} GROUP BY deal, city, address, feed, title, area
        ), districts AS (
            SELECT deal, city, address, sum(listings) AS listings, count_if(title <> '') AS ads,
                   sum(negotiable) AS negotiable, sum(money) AS money, sum(floor_area) AS floor_area
            FROM ads GROUP BY deal, city, address
        )
        SELECT CASE grouping_id() WHEN 0 THEN 'district' WHEN 1 THEN 'city' ELSE 'deal' END AS level,
               deal, coalesce(city, '') AS city, coalesce(address, '') AS address,
               sum(listings) AS listing_count, sum(ads) AS ad_count,
               sum(negotiable) / sum(listings) AS negotiable_share, sum(money) / sum(floor_area) AS price_per_area
        FROM districts GROUP BY GROUPING SETS ((deal, city, address), (deal, city), (deal))
        """,
        rows=with_numeric_columns(
            enriched_listings, "price_basis", "price_vnd", "area_m2"
        ),
    )


@job
def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listing and distinct ad counts, negotiable share and area-weighted price by deal, city and district."""
    return roll_up_supply(*read_tables(spark, data_dir, "listings", "feeds"))


def daily_counts(
    listings: DataFrame, feeds: DataFrame, count_col: str = "listing_count"
) -> DataFrame:
    """Count rows per market and date, omitting dates with no rows."""
    feed_counts = listings.filter("date IS NOT NULL").groupBy("feed", "date").count()
    return (
        with_feed(feed_counts, feeds)
        .groupBy(*MARKET_KEY, "date")
        .agg(expr(f"sum(count) AS {count_col}"))
    )


def aggregate_daily_supply(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count posts and new ads for every day in each market's date range, with 7- and 28-day rolling post totals."""
    first_seen = (
        filter_ad_posts(listings).groupBy(*AD_KEY).agg(expr("min(date) AS date"))
    )
    post_counts = daily_counts(listings, feeds)
    join_keys = [*MARKET_KEY, "date"]
    rolling_sums = (
        f"sum(listing_count) OVER (PARTITION BY deal, city ORDER BY date ROWS {days - 1} PRECEDING) AS sum_{days}d"
        for days in (7, 28)
    )
    return (
        build_market_calendar(post_counts)
        .join(post_counts, join_keys, "left")
        .join(daily_counts(first_seen, feeds, "new_ads"), join_keys, "left")
        .fillna(0)
        .selectExpr("*", *rolling_sums)
    )


@job
def daily_supply_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily posts, new ads and rolling post totals by deal and city, zero-filling missing dates."""
    return aggregate_daily_supply(*read_tables(spark, data_dir, "listings", "feeds"))


def rank_authors(legacy_listings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each feed's ``top_n`` authors by distinct ad count, with author names trimmed and lowercased."""
    author_counts = (
        filter_ad_posts(legacy_listings)
        .withColumn("author", lower(strip("author")))
        .filter("author <> '' AND feed IS NOT NULL")
        .groupBy("feed", "author")
        .agg(
            expr("count(DISTINCT title, address, area) AS ad_count"),
            expr("count(*) AS post_count"),
        )
    )
    author_counts = materialize(author_counts, "authors")
    feed_totals = author_counts.groupBy("feed").agg(expr("sum(ad_count) AS feed_ads"))
    return (
        top_per_group(author_counts, ["feed"], ["ad_count DESC", "author"], top_n)
        .join(feed_totals, "feed")
        .selectExpr(
            "feed",
            "place",
            "author",
            "ad_count",
            "post_count",
            "ad_count / feed_ads AS ad_share",
        )
    )


@job
def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten authors by ad count in each feed of the legacy store, with their share of its ads."""
    return rank_authors(read_table(spark, data_dir, "legacy_listings"))


def measure_feed_overlap(listings: DataFrame) -> DataFrame:
    """Compute the shared post count for each overlapping feed pair, and its fraction of the smaller feed."""
    feed_posts = (
        listings.filter(
            "date IS NOT NULL AND title <> '' AND address <> '' AND price <> '' AND area <> ''"
        )
        .selectExpr(
            "struct(title, address, price, area, date) AS item", "feed AS holder"
        )
        .distinct()
    )
    feed_posts = materialize(feed_posts, "posts")
    feed_sizes = feed_posts.groupBy("holder").count()
    overlaps = count_shared_items(feed_posts).toDF("feed_a", "feed_b", "shared_posts")
    for side in "ab":
        overlaps = skew_safe_join(
            overlaps, feed_sizes.toDF(f"feed_{side}", f"posts_{side}"), [f"feed_{side}"]
        )
    return overlaps.selectExpr(
        "*", "shared_posts / least(posts_a, posts_b) AS containment"
    )


@job
def feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts shared by each pair of feeds to find searches that are crawled twice."""
    return measure_feed_overlap(read_table(spark, data_dir, "listings"))
