"""Entity resolution: match listings to properties and addresses to districts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, expr

from estateflow.catalog import job
from estateflow.functions.text import normalize_place_name, words
from estateflow.operators.components import connected_components
from estateflow.operators.joins import skew_safe_join
from estateflow.operators.listings import with_feed
from estateflow.operators.similarity import SetMatcher
from estateflow.sources.tables import read_tables
from estateflow.sources.versioned import publish_table
from estateflow.workspace import materialize

OFFER_KEY = ("deal", "address", "area", "title")


def list_offers(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per deal, address, area and title, with its minimum ``id`` and ``listings`` count."""
    enriched = with_feed(
        listings.filter("title <> '' AND address <> '' AND area <> ''"), feeds
    )
    return enriched.groupBy(*OFFER_KEY).agg(
        expr("min(id) AS id"), expr("count(*) AS listings")
    )


def _build_word_sets(offers: DataFrame) -> DataFrame:
    blocking_key = expr("struct(deal, address, area) AS block")
    return offers.select(
        "id", blocking_key, array_distinct(words("title")).alias("words")
    )


def match_offers(
    listings: DataFrame, feeds: DataFrame, matcher: SetMatcher | None = None
) -> DataFrame:
    """Return offer pairs with the same deal, address and area whose titles share at least 80% of their words."""
    pairs = (matcher or SetMatcher()).pairs(
        _build_word_sets(list_offers(listings, feeds))
    )
    return pairs.selectExpr(
        "id_a", "id_b", "shared AS shared_words", "total AS all_words"
    )


@job
def same_property_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate offers across all feeds, where agents worded the same property slightly differently."""
    return match_offers(*read_tables(spark, data_dir, "listings", "feeds"))


def identify_properties(
    listings: DataFrame, feeds: DataFrame, matcher: SetMatcher | None = None
) -> DataFrame:
    """Assign each listing a ``property_id``: the minimum listing id in its connected component of matching offers."""
    offers = materialize(list_offers(listings, feeds), "offers")
    edges = (matcher or SetMatcher()).links(_build_word_sets(offers))
    components = connected_components(
        edges.hint("rebalance", "block").select("id_a", "id_b")
    )
    offers = offers.join(
        components.withColumnRenamed("node", "id"), "id", "left"
    ).selectExpr(*OFFER_KEY, "listings", "coalesce(root, id) AS property_id")
    cluster_sizes = offers.groupBy("property_id").agg(
        expr("sum(listings) AS listing_count")
    )
    with_deal = skew_safe_join(listings, feeds.select("feed", "deal"), ["feed"], "left")
    # Single-listing clusters fall back to their own id, so they need no lookup.
    clustered_offers = skew_safe_join(
        offers, cluster_sizes.filter("listing_count > 1"), ["property_id"]
    )
    return skew_safe_join(with_deal, clustered_offers, OFFER_KEY, "left").selectExpr(
        "id",
        "coalesce(property_id, id) AS property_id",
        "coalesce(listing_count, 1) AS listing_count",
    )


@job
def property_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a property id for every listing, clustering reposts, cross-feed duplicates and reworded offers."""
    return publish_table(
        identify_properties(*read_tables(spark, data_dir, "listings", "feeds")),
        output_dir,
        "properties",
    )


def _with_halves(names: DataFrame, name_col: str) -> DataFrame:
    """Explode each row into two: the prefix and suffix of ``name_col``, sized as the two halves of ``length``."""
    halves = f"array(left({name_col}, length DIV 2), right({name_col}, length - length DIV 2))"
    return names.selectExpr("*", f"posexplode({halves}) AS (side, half)")


def match_districts(
    listings: DataFrame, feeds: DataFrame, districts: DataFrame
) -> DataFrame:
    """Match each feed's stored addresses to an official district within edit distance 1 after normalization.

    Candidates are ranked by edit distance, with ties going to the feed's city. A single edit leaves one half of a
    name intact, so candidates come from an equi-join on halves instead of a cross join of addresses and districts.
    """
    spellings = (
        listings.fillna("", ["address"])
        .groupBy("feed", "address")
        .agg(expr("count(*) AS listing_count"))
    )
    spellings = materialize(
        spellings.withColumn("written", normalize_place_name("address")), "spellings"
    )
    address_names = (
        spellings.filter("written <> ''")
        .select("written")
        .distinct()
        .selectExpr(
            "*", "explode(sequence(length(written) - 1, length(written) + 1)) AS length"
        )
    )
    district_names = districts.withColumn(
        "official", normalize_place_name("district")
    ).selectExpr("*", "length(official) AS length")
    candidates = (
        _with_halves(address_names, "written")
        .join(_with_halves(district_names, "official"), ["length", "side", "half"])
        .selectExpr(
            "written",
            "district_id",
            "district",
            "city",
            "levenshtein(written, official) AS edits",
        )
        .filter("edits <= 1")
    )
    ranking_key = "struct(edits, city IS DISTINCT FROM feed_city, district_id)"
    spellings = skew_safe_join(
        spellings, feeds.selectExpr("feed", "city AS feed_city"), ["feed"], "left"
    )
    return (
        skew_safe_join(spellings, candidates, ["written"], "left")
        .groupBy("feed", "address", "listing_count")
        .agg(
            expr(
                f"min_by(struct(district_id, district, city, edits), {ranking_key}) AS best"
            )
        )
        .select("feed", "address", "listing_count", "best.*")
    )


@job
def resolve_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map stored address spellings to official districts, recovering the city that is dropped at load time."""
    return match_districts(
        *read_tables(spark, data_dir, "listings", "feeds", "districts")
    )
