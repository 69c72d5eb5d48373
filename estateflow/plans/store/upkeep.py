"""Maintenance jobs that rewrite the entire store. Each writes a plain directory and leaves its input unchanged.

Rerunning with the same ``output_dir`` replaces that directory and keeps the previous one under ``_replaced``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnull, struct

from estateflow.catalog import job
from estateflow.operators.joins import skew_safe_join
from estateflow.schemas import CONTENT_COLUMNS, TEXT_COLUMNS, enforce_schema
from estateflow.session import task_count
from estateflow.sources.filesystem import replacing
from estateflow.sources.periods import MONTH
from estateflow.sources.stores import FileStore
from estateflow.sources.tables import listings_store, read_tables
from estateflow.workspace import new_folder


def write_store(listings: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Write listings to a new ``FileStore`` that later loads can append to, and read them back."""
    spark = listings.sparkSession
    parent_dir = output_dir or new_folder(spark, name)
    with replacing(spark, parent_dir, name) as staging_dir:
        FileStore(spark, staging_dir).write(listings)
    return spark.read.schema(listings.schema).parquet(
        f"{parent_dir}/{name}", recursiveFileLookup=True
    )


def export_by_month(store: FileStore, output_dir: str | None) -> DataFrame:
    """Export all rows and columns partitioned by month, replacing any previous export, and return a manifest."""
    listings = store.read_whole().selectExpr("*", MONTH)
    # Range partitioning produces a few large files clustered by feed, and spreads a skewed month across many tasks.
    clustered = listings.repartitionByRange(
        task_count(store.spark), "month", "feed", "id"
    )
    parent_dir = output_dir or new_folder(store.spark, "export")
    with replacing(store.spark, parent_dir, "export") as staging_dir:
        clustered.sortWithinPartitions("month", "feed").write.parquet(
            staging_dir, partitionBy="month"
        )
    exported = store.spark.read.schema(listings.schema).parquet(f"{parent_dir}/export")
    return exported.groupBy("feed", "month").agg(
        expr("count(*) AS row_count"),
        expr("coalesce(sum(length(title)), 0) AS title_chars"),
        expr("min(id) AS min_id"),
        expr("max(id) AS max_id"),
        expr("max(loaded_at) AS last_loaded_at"),
    )


@job
def export_listing_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: FileStore | None = None,
) -> DataFrame:
    """Compact the store's small files into monthly partitions, and return a manifest by feed and month."""
    return export_by_month(store or listings_store(spark, data_dir), output_dir)


def merge_legacy(listings: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return all listings plus the legacy-only records, which are deduplicated by content and assigned new ids.

    ``origin`` identifies the source store. ``author`` is the minimum non-empty legacy author for the row's content.
    """
    stored = enforce_schema(listings, "listings").fillna("", TEXT_COLUMNS)
    distinct_legacy = (
        legacy.fillna("", TEXT_COLUMNS)
        .groupBy(*CONTENT_COLUMNS)
        .agg(expr("min(nullif(author, '')) AS author"))
    )
    with_author = skew_safe_join(stored, distinct_legacy, CONTENT_COLUMNS, "left")
    legacy_only = skew_safe_join(
        distinct_legacy,
        stored.selectExpr(*CONTENT_COLUMNS).distinct(),
        CONTENT_COLUMNS,
        "left_anti",
    )
    return with_author.selectExpr("*", "'store' AS origin").unionByName(
        legacy_only.selectExpr(
            "*", "uuid() AS id", "localtimestamp() AS loaded_at", "'legacy' AS origin"
        )
    )


@job
def migrate_legacy_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the legacy SQL store into the current store without duplicating rows present in both."""
    merged = merge_legacy(*read_tables(spark, data_dir, "listings", "legacy_listings"))
    stored_id = "if(origin = 'store', id, NULL) AS stored_id"
    return write_store(merged, output_dir, "merged_store").selectExpr(
        "origin", stored_id, *CONTENT_COLUMNS, "author"
    )


def deduplicate_by_content(listings: DataFrame, count_col: str = "copies") -> DataFrame:
    """Keep the earliest-loaded listing per distinct content, with all columns and the group size in ``count_col``.

    Null and empty strings compare as equal, so a null mask is used to restore the retained row's original nulls.
    """
    null_mask = struct(*(isnull(name).alias(name) for name in TEXT_COLUMNS)).alias(
        "_was_null"
    )
    non_key_columns = [
        _quoted_column(name) for name in listings.columns if name not in CONTENT_COLUMNS
    ]
    return (
        listings.select(
            *CONTENT_COLUMNS, struct(*non_key_columns, null_mask).alias("rest")
        )
        .fillna("", TEXT_COLUMNS)
        .groupBy(*CONTENT_COLUMNS)
        .agg(
            expr("min_by(rest, struct(rest.loaded_at, rest.id)) AS first"),
            count("*").alias(count_col),
        )
        .select(*CONTENT_COLUMNS, "first.*", count_col)
        .withColumns(
            {name: expr(f"if(_was_null.{name}, NULL, {name})") for name in TEXT_COLUMNS}
        )
        .select(*map(_quoted_column, listings.columns), count_col)
    )


def _quoted_column(name: str) -> Column:
    return col(f"`{name.replace('`', '``')}`")


@job
def dedupe_listing_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    store: FileStore | None = None,
) -> DataFrame:
    """Rewrite the store without the duplicates from append-only loads, keeping the earliest-loaded row of each."""
    listings = (store or listings_store(spark, data_dir)).read_whole()
    # Writing the count as a metadata column keeps it out of the new store's schema and avoids a separate table.
    deduplicated = write_store(
        deduplicate_by_content(listings, "_copies"), output_dir, "deduplicated_store"
    )
    return deduplicated.selectExpr(
        "id", "feed", "date", "loaded_at", "_copies AS copies"
    )
