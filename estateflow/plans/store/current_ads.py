"""Maintain a table with one current row per ad, initialized from stored listings and upserted from daily runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from estateflow.catalog import job
from estateflow.operators.cards import CARD_ORDINAL
from estateflow.operators.cutoff import DAILY_CUTOFF
from estateflow.operators.listings import filter_ad_posts
from estateflow.operators.ordering import over
from estateflow.schemas import AD_KEY
from estateflow.sources.tables import read_tables
from estateflow.sources.versioned import VersionedTable
from estateflow.workspace import materialize, new_folder, short_lived_tables

# ``latest`` is the sighting that sets the price. Its field order defines precedence when structs are compared:
# later date, then card over stored listing, then later run, then earlier position within the run.
# ``merged_runs`` has at most one entry per day and prevents a run from being counted twice.
_SCHEMA = """
    feed string, title string, address string, area string, first_date date, sightings bigint,
    latest struct<date: date, run_date: date, priority: bigint, price: string>, merged_runs array<date>
"""


class CurrentAds:
    """Versioned table of current ads at ``path``. Merging runs is idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, StructType.fromDDL(_SCHEMA), AD_KEY)

    def read(self) -> DataFrame:
        """Return each ad's first and last date, sighting count and latest price."""
        columns = (
            "first_date",
            "latest.date AS last_date",
            "sightings",
            "latest.price",
        )
        return self._table.read().selectExpr(*AD_KEY, *columns)

    def start_from(self, listings: DataFrame) -> None:
        """Initialize the table from stored listings with a non-null date, unless it is already initialized."""
        load_order = "struct(date, loaded_at)"
        load_stats = (
            filter_ad_posts(listings)
            .filter("date IS NOT NULL")
            .groupBy(*AD_KEY, "date", "loaded_at")
            .agg(
                expr("count(*) AS posts"),
                expr("min_by(coalesce(price, ''), id) AS price"),
            )
        )
        ads = load_stats.groupBy(*AD_KEY).agg(
            expr("min(date) AS first_date"),
            expr("sum(posts) AS sightings"),
            expr(
                f"""struct(max(date) AS date, CAST(NULL AS DATE) AS run_date, 0L AS priority,
                           max_by(price, {load_order}) AS price) AS latest"""
            ),
            expr("CAST(array() AS ARRAY<DATE>) AS merged_runs"),
        )
        self._table.merge(0, ads)

    def merge_runs(self, cards: DataFrame) -> None:
        """Upsert ads one run date at a time, counting the cards that passed the cutoff as sightings.

        Each run date is committed separately, so the next call can resume after an interruption.
        """
        with short_lived_tables(cards.sparkSession):
            changes = materialize(
                self._rows_after_each_day(cards).sortWithinPartitions("run_date"),
                "changed_ads",
            )
            for (run_date,) in sorted(changes.select("run_date").distinct().collect()):
                self._table.upsert(
                    self._table.next_version(),
                    changes.filter(f"run_date = DATE '{run_date}'"),
                )

    def _rows_after_each_day(self, cards: DataFrame) -> DataFrame:
        """Return each ad's cumulative state after each unmerged run date, reading the table once for all dates."""
        latest_expr = f"max(struct(date, run_date, -({CARD_ORDINAL}) AS priority, price)) AS day_latest"
        daily_stats = (
            filter_ad_posts(cards)
            .groupBy(*AD_KEY, "run_date")
            .agg(
                expr("min(date) AS day_first"),
                expr("count(*) AS day_sightings"),
                expr(latest_expr),
            )
        )
        daily_stats = materialize(daily_stats, "sightings")
        # Semi-join on the incoming ad keys first to avoid shuffling the full table when the batch is small.
        existing_ads = self._table.read().join(
            daily_stats.selectExpr(*AD_KEY), list(AD_KEY), "left_semi"
        )
        running_window = over(AD_KEY, ["run_date"])
        return (
            daily_stats.join(existing_ads, list(AD_KEY), "left")
            .filter("array_contains(merged_runs, run_date) IS NOT TRUE")
            .selectExpr(
                *AD_KEY,
                "run_date",
                f"least(first_date, min(day_first) {running_window}) AS first_date",
                f"coalesce(sightings, 0) + sum(day_sightings) {running_window} AS sightings",
                f"greatest(latest, max(day_latest) {running_window}) AS latest",
                f"concat(coalesce(merged_runs, array()), collect_list(run_date) {running_window}) AS merged_runs",
            )
        )


@job
def upsert_current_ads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one current row per ad: initialize from stored listings, then merge cards that pass the daily cutoff."""
    listings, raw_cards = read_tables(spark, data_dir, "listings", "raw_cards")
    ads = CurrentAds(spark, f"{output_dir or new_folder(spark, 'ads')}/current_ads")
    ads.start_from(listings)
    ads.merge_runs(DAILY_CUTOFF.apply(raw_cards))
    return ads.read()
