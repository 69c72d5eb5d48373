"""Imputation of missing listing attributes: bedroom count and property kind."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, xxhash64

from estateflow.catalog import job
from estateflow.operators.listings import with_feed
from estateflow.operators.numbers import with_numeric_columns
from estateflow.plans.models.pricing import TRAIN_BEFORE
from estateflow.plans.models.token_model import (
    fit_classifier,
    tags,
    title_words,
    deduplicate_examples,
)
from estateflow.schemas import AD_KEY
from estateflow.sources.tables import read_market
from estateflow.workspace import materialize

HOME_KINDS = ("flat", "house", "villa")

# Titles abbreviate bedroom count and area, as in "3PN" and "76m2".
TITLE_BEDROOMS = r"try_cast(regexp_extract(title, r'([0-9]{1,9}+) ?[Pp][Nn]\b') AS INT)"
TITLE_AREA = r"try_cast(regexp_extract(title, r'([0-9][0-9.,]{0,9}+) ?[Mm][2²](?![0-9])') AS INT)"


def predict_bedrooms(
    listings: DataFrame, feeds: DataFrame, cutoff: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the bedroom count of homes that lack one and, for validation, of homes dated on or after ``cutoff``."""
    homes = with_feed(listings, feeds.filter(col("kind").isin(*HOME_KINDS)))
    homes = with_numeric_columns(
        homes, "area_m2", "bedroom_count", "toilet_count"
    ).filter("area_m2 IS NOT NULL")
    tokens = tags(
        size="array(kind, string(round(6 * ln(area_m2))))",
        toilets="toilet_count",
        title=TITLE_BEDROOMS,
    )
    ad_hash = xxhash64(*AD_KEY).alias("ad")
    homes = homes.select(
        "id", ad_hash, "date", expr("bedroom_count AS label"), tokens.alias("tokens")
    )
    homes = materialize(homes, "homes")

    model = fit_classifier(
        deduplicate_examples(
            homes.filter(f"label IS NOT NULL AND date < DATE '{cutoff}'")
        )
    )
    return model.predict(
        homes.filter(f"label IS NULL OR date >= DATE '{cutoff}'")
    ).selectExpr(
        "id",
        "label AS actual_bedrooms",
        "greatest(1, CAST(prediction AS INT)) AS predicted_bedrooms",
    )


@job
def impute_bedrooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing bedroom counts from each home's area, toilet count and title."""
    return predict_bedrooms(*read_market(spark, data_dir))


def predict_kinds(
    listings: DataFrame, feeds: DataFrame, cutoff: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Predict the property kind of listings in mixed feeds using only their own text fields.

    Listings dated on or after ``cutoff`` are also scored for validation.
    """
    df = with_numeric_columns(
        with_feed(listings, feeds),
        "area_m2",
        "unit_price",
        "bedroom_count",
        "toilet_count",
    )
    attribute_tokens = tags(
        size="array(round(3 * ln(area_m2)), least(7, coalesce(bedroom_count, toilet_count, 0)))",
        rooms="array(bedroom_count IS NULL, toilet_count IS NULL)",
        price="round(3 * ln(unit_price))",
    )
    tokens = concat(attribute_tokens, title_words()).alias("tokens")
    df = materialize(
        df.select("id", "date", expr("kind AS label"), tokens), "described"
    )

    model = fit_classifier(
        deduplicate_examples(df.filter(f"label IS NOT NULL AND date < DATE '{cutoff}'"))
    )
    return model.predict(
        df.filter(f"label IS NULL OR date >= DATE '{cutoff}'")
    ).selectExpr(
        "id",
        "label AS feed_kind",
        "coalesce(CAST(prediction AS STRING), 'unknown') AS predicted_kind",
    )


@job
def classify_property_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a property kind classifier on single-kind feeds and use it to label listings in mixed feeds."""
    return predict_kinds(*read_market(spark, data_dir))
