"""New-ad and price-drop alerts from the card stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from estateflow.catalog import job
from estateflow.functions.dates import time_bucket_start
from estateflow.operators.cards import get_unique_cards, parse_card_fields
from estateflow.operators.joins import skew_safe_join
from estateflow.operators.listings import (
    filter_ad_posts,
    get_latest_posts,
    get_priced_posts,
)
from estateflow.operators.numbers import with_numeric_columns
from estateflow.operators.ordering import with_lag_and_lead
from estateflow.schemas import AD_KEY, CARD_KEY
from estateflow.sources.tables import read_table, stream_table
from estateflow.streaming.runner import MicroBatch, TableStream
from estateflow.workspace import materialize

_AD_KEY_SCHEMA = "feed string, title string, address string, area string"
_SIGHTING_ORDER = ("fetched_at", "run_date", "page_num", "card_pos")
_SIGHTING_ORDER_STRUCT = f"struct({', '.join(_SIGHTING_ORDER)})"


class _AdStream(TableStream):
    """Base class for streams that compare cards against a snapshot of ``listings`` taken on the first run."""

    def __init__(self, listings: DataFrame, folder: str | None = None) -> None:
        super().__init__(listings.sparkSession, folder)
        self._listings, self._index = listings, self.table(
            "stored_ads", f"{_AD_KEY_SCHEMA}, stored_vnd bigint"
        )

    def stored_ads(self, batch: MicroBatch) -> DataFrame:
        """Return the stored ads for the batch's feeds, with each ad's latest price, if any, as ``stored_vnd``.

        The store is scanned once to build an index sorted by ad key, so each batch reads only the part it needs.
        """
        if self._index.next_version() == 0:
            prices = get_latest_posts(get_priced_posts(self._listings)).selectExpr(
                *AD_KEY, "price_vnd"
            )
            ads = prices.unionByName(
                filter_ad_posts(self._listings).select(*AD_KEY),
                allowMissingColumns=True,
            )
            self._index.replace(
                ads.groupBy(*AD_KEY)
                .agg(expr("max(price_vnd) AS stored_vnd"))
                .orderBy(*AD_KEY)
            )
        return batch.same_feeds(self._index.read())


class NewAds(_AdStream):
    """Maintains one row per streamed ad missing from ``listings``, with the time and price of its first card."""

    def __init__(self, listings: DataFrame, folder: str | None = None) -> None:
        super().__init__(listings, folder)
        self.result = self.table(
            "new_ads",
            f"{_AD_KEY_SCHEMA}, first_seen timestamp_ntz, price string",
            AD_KEY,
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        first_card = expr(
            f"min(struct({_SIGHTING_ORDER_STRUCT} AS moment, coalesce(price, '') AS price)) AS first"
        )
        ads = (
            filter_ad_posts(parse_card_fields(stream)).groupBy(*AD_KEY).agg(first_card)
        )
        return ads.selectExpr(
            *AD_KEY, "first.moment.fetched_at AS first_seen", "first.price"
        )

    def update(self, batch: MicroBatch) -> None:
        # Filter the index to the batch's ads first to avoid shuffling it when the batch is small.
        stored_ads = skew_safe_join(
            self.stored_ads(batch), batch.rows, AD_KEY, "left_semi"
        )
        self.result.upsert(
            batch.number, batch.rows.join(stored_ads, list(AD_KEY), "left_anti")
        )


@job
def stream_new_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each ad in the card stream that is not in the listings store."""
    alerts = NewAds(read_table(spark, data_dir, "listings"), output_dir)
    return alerts.drain(stream_table(spark, data_dir, "raw_cards"))


class PriceDrops(_AdStream):
    """Emits an alert for each card priced below its ad's previous card, falling back to the ad's latest listing.

    A late-arriving card can trigger or retract the alert for the next card. All priced cards are therefore
    retained, and each batch recomputes an ad's alerts from its earliest incoming card onwards.
    """

    def __init__(self, listings: DataFrame, folder: str | None = None) -> None:
        super().__init__(listings, folder)
        position_schema = "run_date date, page_num int, card_pos int"
        self.sightings = self.table(
            "priced_cards",
            f"{_AD_KEY_SCHEMA}, fetched_at timestamp_ntz, {position_schema}, price_vnd bigint",
            CARD_KEY,
            order=AD_KEY,
        )
        self.result = self.table(
            "price_drops",
            f"feed string, {position_schema}, title string, previous_vnd bigint, price_vnd bigint",
            CARD_KEY,
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        cards = with_numeric_columns(filter_ad_posts(get_unique_cards(df)), "price_vnd")
        return cards.filter("price_vnd IS NOT NULL").selectExpr(
            *self.sightings.schema.names
        )

    def update(self, batch: MicroBatch) -> None:
        new_cards = batch.rows.join(
            batch.same_runs(self.sightings), list(CARD_KEY), "left_anti"
        )
        self.sightings.merge(batch.number, new_cards)

        affected_ads = materialize(
            batch.rows.groupBy(*AD_KEY).agg(
                expr(f"min({_SIGHTING_ORDER_STRUCT}) AS since")
            ),
            "touched_ads",
        )
        history = materialize(
            skew_safe_join(
                batch.same_feeds(self.sightings.read()), affected_ads, AD_KEY
            ),
            "ad_history",
        )
        prior_cards = history.filter(f"{_SIGHTING_ORDER_STRUCT} < since")
        affected_cards = history.filter(f"{_SIGHTING_ORDER_STRUCT} >= since")

        stored_ads = skew_safe_join(
            self.stored_ads(batch), affected_ads, AD_KEY, "left_semi"
        )
        baseline_prices = (
            prior_cards.groupBy(*AD_KEY)
            .agg(expr(f"max_by(price_vnd, {_SIGHTING_ORDER_STRUCT}) AS settled_vnd"))
            .join(stored_ads, list(AD_KEY), "full")
        )
        bucketed = affected_cards.withColumn(
            "second", time_bucket_start("fetched_at", 1)
        )
        alerts = (
            skew_safe_join(
                with_lag_and_lead(
                    bucketed, AD_KEY, ["second"], _SIGHTING_ORDER, "price_vnd"
                ),
                baseline_prices,
                AD_KEY,
                "left",
            )
            .selectExpr(
                "*",
                "coalesce(previous_price_vnd, settled_vnd, stored_vnd) AS previous_vnd",
            )
            .filter("price_vnd < previous_vnd")
        )
        stale_alerts = batch.same_feeds(batch.before(self.result)).join(
            affected_cards, list(CARD_KEY), "left_semi"
        )
        self.result.merge(batch.number, alerts, stale_alerts)


@job
def stream_price_drops(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a streamed card's price is below the ad's last observed price."""
    alerts = PriceDrops(read_table(spark, data_dir, "listings"), output_dir)
    return alerts.drain(stream_table(spark, data_dir, "raw_cards"))
