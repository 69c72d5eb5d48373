"""Numeric parsing of stored display text, and data quality checks for missing, unparseable or inconsistent values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from estateflow.catalog import job
from estateflow.operators.numbers import NUMBER_COLUMNS, with_numeric_columns
from estateflow.sources.tables import read_table
from estateflow.sources.versioned import publish_table

# Per-field SQL predicates that flag a non-empty value as unparseable.
_UNREADABLE_PREDICATES = {
    "title": "false",
    "address": "false",
    "price": "price_basis = 'unreadable'",
    "area": "area_m2 IS NULL",
    "price_per_m2": "shown_unit_price IS NULL",
    "bedrooms": "bedroom_count IS NULL",
    "toilets": "toilet_count IS NULL",
}

# Price divided by area differs from the displayed price per square metre by more than 5%.
CONTRADICTS_SHOWN_PRICE = "20 * abs(unit_price - shown_unit_price) > shown_unit_price"


@job
def typed_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the listings with numeric price, area and room columns alongside the display text."""
    typed = with_numeric_columns(
        read_table(spark, data_dir, "listings"), *NUMBER_COLUMNS
    )
    return publish_table(typed, output_dir, "typed_listings").selectExpr(
        "id", *NUMBER_COLUMNS
    )


def profile_fields(listings: DataFrame) -> DataFrame:
    """Return exact counts of missing, unparseable and distinct values for each feed and text field."""
    stack_args = ", ".join(
        f"'{field}', nullif({field}, ''), {predicate}"
        for field, predicate in _UNREADABLE_PREDICATES.items()
    )
    return (
        with_numeric_columns(
            listings,
            "price_basis",
            "area_m2",
            "shown_unit_price",
            "bedroom_count",
            "toilet_count",
        )
        .selectExpr(
            "feed",
            f"stack({len(_UNREADABLE_PREDICATES)}, {stack_args}) AS (field, value, is_unreadable)",
        )
        .groupBy("feed", "field", "value", "is_unreadable")
        .count()
        .groupBy("feed", "field")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS missing"),
            expr(
                "sum(if(value IS NOT NULL AND is_unreadable, count, 0)) AS unreadable"
            ),
            expr("count(value) AS distinct_values"),
            expr("coalesce(max(length(value)), 0) AS max_length"),
        )
    )


@job
def listing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's text fields: missing, unparseable and distinct value counts, and maximum length."""
    return profile_fields(read_table(spark, data_dir, "listings"))


def find_price_contradictions(listings: DataFrame) -> DataFrame:
    """Return listings whose computed and displayed prices per square metre differ by more than 5%."""
    return (
        with_numeric_columns(listings, "unit_price", "shown_unit_price")
        .filter(CONTRADICTS_SHOWN_PRICE)
        .selectExpr(
            "id",
            "feed",
            "unit_price",
            "shown_unit_price",
            "unit_price / shown_unit_price AS ratio",
        )
    )


@job
def unit_price_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings whose price and area are inconsistent with their displayed price per square metre."""
    return find_price_contradictions(read_table(spark, data_dir, "listings"))
