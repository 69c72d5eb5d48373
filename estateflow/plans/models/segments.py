"""Segmentation of the sale and rental markets."""

from pyspark.sql import DataFrame, SparkSession

from estateflow.catalog import job
from estateflow.operators.kmeans import cluster_points
from estateflow.operators.listings import with_feed
from estateflow.operators.numbers import with_numeric_columns
from estateflow.sources.tables import read_tables
from estateflow.workspace import materialize


def segment_listings(
    listings: DataFrame, feeds: DataFrame, num_segments: int = 6
) -> DataFrame:
    """Cluster each deal's priced listings by standardised log area and log unit price, cheapest segment first."""
    parsed = with_numeric_columns(
        with_feed(listings, feeds), "area_m2", "unit_price"
    ).filter("unit_price IS NOT NULL")
    points = materialize(
        parsed.selectExpr(
            "id", "deal AS group", "ln(area_m2) AS x", "ln(unit_price) AS y"
        ),
        "points",
    )
    return cluster_points(points, num_segments).selectExpr(
        "id", "group AS deal", "cluster AS segment"
    )


@job
def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the sale and rental markets into six segments each by area and unit price."""
    return segment_listings(*read_tables(spark, data_dir, "listings", "feeds"))
