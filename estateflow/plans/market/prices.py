"""Price statistics by location and period, and price outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr

from estateflow.catalog import job
from estateflow.functions.text import distinct_bigrams, words
from estateflow.operators.joins import join_summary
from estateflow.operators.listings import (
    filter_ad_posts,
    filter_through_month,
    get_latest_posts,
    priced,
    with_feed,
)
from estateflow.operators.numbers import with_numeric_columns
from estateflow.operators.ordering import over, top_per_group
from estateflow.operators.quantiles import exact_quantiles
from estateflow.schemas import PLACE_KEY
from estateflow.sources.tables import read_market, read_tables
from estateflow.workspace import materialize

# In districts with enough listings, a price off the median by more than this factor is treated as a data entry error.
OUTLIER_FACTOR = 5
OUTLIER_MIN_GROUP = 5


def with_district_median(
    listings: DataFrame, extra_columns: Sequence[str]
) -> DataFrame:
    """Add the ``group_median`` and ``group_size`` of each priced listing's location and year.

    ``side`` is 'high' or 'low' for an outlier and otherwise null. The listings are read twice, so their location,
    date, unit price and ``extra_columns`` are materialized first.
    """
    group_keys = [*PLACE_KEY, "year"]
    priced_listings = materialize(
        listings.selectExpr(
            *PLACE_KEY, "date", "year(date) AS year", "unit_price", *extra_columns
        ),
        "priced",
    )
    medians = exact_quantiles(
        priced_listings, group_keys, "unit_price", {"group_median": 0.5}, "group_size"
    )
    return join_summary(priced_listings, medians, group_keys).selectExpr(
        "*",
        f"""CASE WHEN group_size < {OUTLIER_MIN_GROUP} THEN NULL
                 WHEN unit_price > {OUTLIER_FACTOR} * group_median THEN 'high'
                 WHEN {OUTLIER_FACTOR} * unit_price < group_median THEN 'low' END AS side""",
    )


@job
def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose price per square metre is far from their district's median, e.g. due to a unit error."""
    flagged = with_district_median(
        priced(*read_tables(spark, data_dir, "listings", "feeds")), ["id"]
    )
    return flagged.filter("side IS NOT NULL").selectExpr(
        "id", "side", "unit_price", "group_median", "group_size"
    )


def explain_outliers(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each outlier with the ``power`` of ten, from -3 to 3, that corrects it and the supporting ``evidence``.

    The corrected price, rounded half up, must be within 5% of the unit price that the card displays or, if it
    displays none, within a factor of two of the district's median. So power 0 means that the card confirms the
    price. If no power fits, the evidence is 'none'.
    """
    flagged = with_district_median(
        priced(listings, feeds, "shown_unit_price"), ["id", "shown_unit_price"]
    )
    nearest_power = (
        "int(round(log10(coalesce(shown_unit_price, group_median) / unit_price)))"
    )
    within_tolerance = """coalesce(20BD * abs(shifted - shown_unit_price) <= shown_unit_price,
                       shifted BETWEEN group_median / 2 AND group_median * 2) AS fits"""
    return (
        flagged.filter("side IS NOT NULL")
        .selectExpr("*", f"greatest(-3, least(3, {nearest_power})) AS shift")
        .selectExpr(
            "*",
            "bigint(round(unit_price * CAST(pow(10, shift) AS DECIMAL(7, 3)))) AS shifted",
        )
        .selectExpr("*", within_tolerance)
        .selectExpr(
            "id",
            "unit_price",
            "if(fits, shift, NULL) AS power",
            "if(fits, shifted, NULL) AS corrected_unit_price",
            "if(fits, if(shown_unit_price IS NULL, 'district_median', 'shown_unit_price'), 'none') AS evidence",
        )
    )


@job
def correct_unit_slips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a corrected price per square metre for outliers that are off by a power of ten."""
    return explain_outliers(*read_tables(spark, data_dir, "listings", "feeds"))


def compute_monthly_quartiles(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute exact unit price quartiles by location and month, and the median's month-over-month ratio."""
    priced_listings = priced(listings, feeds).selectExpr(
        "*", "trunc(date, 'month') AS month"
    )
    quartiles = {"p25": 0.25, "median": 0.5, "p75": 0.75}
    month_window = over(PLACE_KEY, ["month"])
    return exact_quantiles(
        priced_listings, [*PLACE_KEY, "month"], "unit_price", quartiles, "listing_count"
    ).selectExpr(
        "*",
        f"if(lag(month) {month_window} = add_months(month, -1), median / lag(median) {month_window}, NULL) AS month_ratio",
    )


@job
def district_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's monthly quartiles of price per square metre, with the month-over-month change."""
    return compute_monthly_quartiles(*read_tables(spark, data_dir, "listings", "feeds"))


def compare_jan_feb_yoy(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute each location's January-February listing count and median unit price, with year-over-year ratios."""
    jan_feb_listings = with_numeric_columns(
        with_feed(filter_through_month(listings), feeds).fillna("", ["address"]),
        "unit_price",
    )
    group_keys = [*PLACE_KEY, "year"]
    price_counts = materialize(
        jan_feb_listings.groupBy(
            *PLACE_KEY, expr("year(date) AS year"), "unit_price"
        ).count(),
        "prices",
    )
    medians = exact_quantiles(
        price_counts,
        group_keys,
        "unit_price",
        {"median_unit_price": 0.5},
        "priced",
        weight="count",
    )
    prior_year_window = f"OVER (PARTITION BY {', '.join(PLACE_KEY)} ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    return (
        price_counts.groupBy(*group_keys)
        .agg(expr("sum(count) AS listing_count"))
        .join(medians.drop("priced"), group_keys, "left")
        .selectExpr(
            "*",
            f"listing_count / max(listing_count) {prior_year_window} AS count_ratio",
            f"median_unit_price / max(median_unit_price) {prior_year_window} AS price_ratio",
        )
    )


@job
def early_year_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each district's January-February supply and prices year over year."""
    return compare_jan_feb_yoy(*read_tables(spark, data_dir, "listings", "feeds"))


def estimate_yields(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Divide annualized median rent by median sale price, both per square metre, for groups that have both."""
    priced_listings = priced(
        listings, feeds.filter("deal IN ('sale', 'rent')").fillna("all", ["kind"])
    )
    group_keys = ["city", "address", "kind", "year"]
    priced_listings = priced_listings.selectExpr("*", "year(date) AS year")
    return (
        exact_quantiles(
            priced_listings,
            [*group_keys, "deal"],
            "unit_price",
            {"median": 0.5},
            "count",
        )
        .groupBy(*group_keys)
        .agg(
            *(
                expr(
                    f"max({measure}) FILTER (WHERE deal = '{deal}') AS {deal}_{measure}"
                )
                for measure in ("count", "median")
                for deal in ("sale", "rent")
            )
        )
        .filter("sale_count > 0 AND rent_count > 0")
        .selectExpr("*", "12 * rent_median / sale_median AS gross_yield")
    )


@job
def rental_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gross rental yield by district, property type and year from the sale and rent feeds."""
    return estimate_yields(*read_tables(spark, data_dir, "listings", "feeds"))


def find_cheapest_ads(
    listings: DataFrame, feeds: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` ads with the lowest unit price per location and bedroom count, excluding outliers."""
    extra_columns = ["id", "feed", "title", "area", "loaded_at", "bedroom_count"]
    flagged = with_district_median(
        priced(listings, feeds, "bedroom_count"), extra_columns
    )
    latest_posts = get_latest_posts(
        filter_ad_posts(flagged.filter("side IS NULL AND bedroom_count IS NOT NULL"))
    )
    group_keys = [*PLACE_KEY, "bedroom_count"]
    cheapest = top_per_group(
        latest_posts, group_keys, ["unit_price", "date DESC", "id"], top_n
    )
    return cheapest.selectExpr(*group_keys, "place", "id", "date", "unit_price")


@job
def best_value_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest ads for each district and bedroom count, by latest price per square metre."""
    return find_cheapest_ads(*read_tables(spark, data_dir, "listings", "feeds"))


def compute_phrase_premiums(
    listings: DataFrame, feeds: DataFrame, min_listings: int = 20
) -> DataFrame:
    """Compute the geometric mean ratio of unit price to district median for each deal type and title bigram."""
    return (
        with_district_median(priced(listings, feeds), ["title"])
        .select(
            "deal",
            expr("ln(unit_price / group_median) AS log_ratio"),
            words("title").alias("words"),
        )
        .select("deal", "log_ratio", explode(distinct_bigrams("words")).alias("phrase"))
        .groupBy("deal", "phrase")
        .agg(expr("count(*) AS listing_count"), expr("exp(avg(log_ratio)) AS premium"))
        .filter(f"listing_count >= {min_listings}")
    )


@job
def title_phrase_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find title phrases, such as street frontage or river view, that are associated with higher or lower prices."""
    return compute_phrase_premiums(*read_market(spark, data_dir))
