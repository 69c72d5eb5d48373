"""Base views of stored listings, shared by queries and models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from estateflow.operators.joins import skew_safe_join
from estateflow.operators.numbers import with_numeric_columns
from estateflow.operators.ordering import first_per_group
from estateflow.schemas import AD_KEY, MARKET_KEY


def latest_dates(listings: DataFrame) -> DataFrame:
    """Return each feed's ``stored_rows`` and ``max_date`` (null if the feed has no dated rows)."""
    return listings.groupBy("feed").agg(
        expr("count(*) AS stored_rows"), expr("max(date) AS max_date")
    )


def merge_latest_dates(totals: DataFrame, *keys: str) -> DataFrame:
    """Merge partial ``latest_dates`` results, grouping by feed and any additional ``keys``."""
    by_feed = totals.groupBy("feed", *keys)
    return by_feed.agg(
        expr("sum(stored_rows) AS stored_rows"), expr("max(max_date) AS max_date")
    )


def filter_through_month(listings: DataFrame, last_month: int = 2) -> DataFrame:
    """Keep listings dated from January through ``last_month`` of any year."""
    return listings.filter(f"month(date) <= {last_month}")


def with_feed(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Add the feed's ``deal``, ``city`` and ``kind``, dropping listings from unconfigured feeds."""
    return skew_safe_join(listings, feeds.select("feed", *MARKET_KEY, "kind"), ["feed"])


def filter_located_listings(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Keep listings that have a date and an address and belong to a configured feed."""
    return with_feed(listings.filter("date IS NOT NULL AND address <> ''"), feeds)


def priced(listings: DataFrame, feeds: DataFrame, *numeric_cols: str) -> DataFrame:
    """Return the located listings that have a ``unit_price``, adding any requested ``numeric_cols``."""
    return with_numeric_columns(
        filter_located_listings(listings, feeds), "unit_price", *numeric_cols
    ).filter("unit_price IS NOT NULL")


def filter_ad_posts(df: DataFrame) -> DataFrame:
    """Keep ad posts (rows with a title), filling null ``address`` and ``area`` with '' so the ad key has no nulls."""
    return df.filter("title <> ''").fillna("", ["address", "area"])


def get_priced_posts(listings: DataFrame, *numeric_cols: str) -> DataFrame:
    """Return the dated ad posts that have a ``price_vnd``, adding any requested ``numeric_cols``."""
    posts = filter_ad_posts(listings).filter("date IS NOT NULL")
    return with_numeric_columns(posts, "price_vnd", *numeric_cols).filter(
        "price_vnd IS NOT NULL"
    )


def get_latest_posts(posts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest post for each ad and any ``per`` columns, ordered by date and then load time."""
    return first_per_group(
        posts, [*AD_KEY, *per], ["date DESC", "loaded_at DESC", "id"]
    )


def build_market_calendar(df: DataFrame) -> DataFrame:
    """Build a date spine for each market, from its first to its last date in ``df``."""
    date_ranges = df.groupBy(*MARKET_KEY).agg(
        expr("sequence(min(date), max(date)) AS dates")
    )
    return date_ranges.selectExpr(*MARKET_KEY, "explode(dates) AS date")
