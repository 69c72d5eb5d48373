"""Analytics warehouse: validated price facts in a star schema, with a reject reason for every excluded listing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from estateflow.catalog import job
from estateflow.operators.joins import skew_safe_join, join_summary
from estateflow.operators.numbers import with_numeric_columns
from estateflow.plans.market.prices import explain_outliers
from estateflow.plans.store.matching import match_districts
from estateflow.plans.store.upkeep import deduplicate_by_content
from estateflow.schemas import TABLE_SCHEMAS
from estateflow.sources.filesystem import replacing
from estateflow.sources.tables import read_tables
from estateflow.workspace import materialize, new_folder, short_lived_tables

FACT_COLUMNS = ("id", "status", "feed", "district_id", "date", "area_m2", "unit_price")
CALENDAR_PARTS = ("year", "quarter", "month", "weekday")
DIMENSION_KEYS = {"feeds": "feed", "districts": "district_id", "calendar": "date"}

_IS_FACT = "status IN ('clean', 'corrected')"


def validate_listings(
    listings: DataFrame, feeds: DataFrame, districts: DataFrame
) -> DataFrame:
    """Add ``district_id``, ``area_m2``, ``unit_price`` (corrected where possible) and the first matching ``status``."""
    district_lookup = match_districts(listings, feeds, districts).selectExpr(
        "feed", "address AS spelling", "district_id"
    )
    district_lookup = skew_safe_join(
        district_lookup,
        feeds.selectExpr("feed", "true AS is_configured"),
        ["feed"],
        "left",
    )
    typed = with_numeric_columns(listings, "area_m2", "unit_price").withColumn(
        "spelling", expr("coalesce(address, '')")
    )
    return (
        join_summary(typed, district_lookup, ["feed", "spelling"])
        .join(
            deduplicate_by_content(listings).selectExpr("id", "true AS is_first"),
            "id",
            "left",
        )
        .join(explain_outliers(listings, feeds).drop("unit_price"), "id", "left")
        .selectExpr(
            *TABLE_SCHEMAS["listings"].names,
            "district_id",
            "area_m2",
            "coalesce(corrected_unit_price, unit_price) AS unit_price",
            """CASE WHEN is_first IS NULL THEN 'copy'
                    WHEN is_configured IS NULL THEN 'unknown_feed'
                    WHEN date IS NULL THEN 'undated'
                    WHEN district_id IS NULL THEN 'no_district'
                    WHEN unit_price IS NULL THEN 'unpriced'
                    WHEN evidence = 'none' THEN 'outlier'
                    WHEN power <> 0 THEN 'corrected' ELSE 'clean' END AS status""",
        )
    )


def build_warehouse(
    listings: DataFrame, feeds: DataFrame, districts: DataFrame, output_dir: str
) -> str:
    """Write ``facts``, ``rejects`` and the three dimension tables as Parquet, and return the warehouse directory.

    The new tables replace the previous build together, and only after the foreign key checks pass.
    """
    spark = listings.sparkSession
    with short_lived_tables(spark), replacing(
        spark, output_dir, "warehouse"
    ) as staging_dir:
        validated = materialize(
            validate_listings(listings, feeds, districts), "screened"
        )
        facts = validated.filter(_IS_FACT).select(*FACT_COLUMNS)
        date_spine = facts.selectExpr("explode(sequence(min(date), max(date))) AS date")
        tables = {
            "facts": facts,
            "rejects": validated.filter(f"NOT {_IS_FACT}").select(
                *TABLE_SCHEMAS["listings"].names, "status"
            ),
            "feeds": feeds,
            "districts": districts,
            "calendar": date_spine.selectExpr(
                "*", *(f"{part}(date) AS {part}" for part in CALENDAR_PARTS)
            ),
        }
        for name, df in tables.items():
            df.write.parquet(f"{staging_dir}/{name}")
        check_foreign_keys(spark, staging_dir)
    return f"{output_dir}/warehouse"


def check_foreign_keys(spark: SparkSession, warehouse_dir: str) -> None:
    """Raise ``ValueError`` unless every written fact row matches exactly one row in each dimension table."""
    facts = spark.read.parquet(f"{warehouse_dir}/facts")
    for name, key in DIMENSION_KEYS.items():
        unique_keys = (
            spark.read.parquet(f"{warehouse_dir}/{name}")
            .groupBy(key)
            .count()
            .filter("count = 1")
        )
        if (
            violation := facts.select(key)
            .distinct()
            .join(unique_keys, key, "left_anti")
            .first()
        ):
            raise ValueError(
                f"{name} does not have exactly one row with {key} {violation[key]!r}"
            )


@job
def build_price_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the price warehouse, and return every listing as either a fact or a reject."""
    tables = read_tables(spark, data_dir, "listings", "feeds", "districts")
    warehouse_dir = build_warehouse(
        *tables, output_dir or new_folder(spark, "warehouse")
    )
    facts, rejects, feeds, districts = (
        spark.read.parquet(f"{warehouse_dir}/{name}")
        for name in ("facts", "rejects", "feeds", "districts")
    )
    enriched = skew_safe_join(
        skew_safe_join(facts, feeds.select("feed", "deal"), ["feed"]),
        districts,
        ["district_id"],
    )
    enriched = enriched.select(
        "id", "status", "date", "deal", "district_id", "city", "area_m2", "unit_price"
    )
    return enriched.unionByName(
        rejects.select("id", "status"), allowMissingColumns=True
    )
