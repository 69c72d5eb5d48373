"""Exact nearest-neighbour search for comparables: recent listings in the same place with the closest area.

Every listing is a *subject* to be valued, and a priced listing is also an *offer* (a candidate comparable). Joining
each subject to all recent offers in its place would be quadratic. Instead the data is partitioned into bounded-size
*tiles* that contain every offer their subjects may need, and each tile is searched in sorted order.

* Time is split into periods as long as the lookback window, so an offer is replicated to at most two.
* An oversized period is split into bands by area. Each band also receives a *halo*: for every day, the few nearest
  offers on either side of it.
* A band with too many subjects is split into shards, each with a copy of the band's offers.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from estateflow.operators.joins import skew_safe_join
from estateflow.operators.ordering import over, top_per_group
from estateflow.operators.tile_search import FRACTION_UNIT, search_tiles
from estateflow.session import task_count
from estateflow.workspace import materialize

_BINS_PER_LOG_UNIT = 4096
_BIN_SENTINEL = 2**31
# Kept low so that a task can sort its bundles in memory.
_BUNDLES_PER_TASK = 16
_PERIOD_KEYS = ["place", "period"]
_RESULT_SCHEMA = (
    "id string, comparable_count int, nearest_id string, estimate_vnd double"
)


@dataclass(frozen=True)
class ComparableSearch:
    """Finds ``count`` comparables from the ``days`` before each listing. ``tile_rows`` only affects performance."""

    count: int = 5
    days: int = 90
    tile_rows: int = 50_000

    def value(self, listings: DataFrame) -> DataFrame:
        """Estimate prices for ``(id, place, date, title, exact_area, area_m2, unit_price)`` rows.

        ``unit_price`` may be null. Comparables must have a price and a different title, and are ranked by area
        difference, then latest date, then id. ``estimate_vnd`` is the listing's area times their median unit price.
        """
        compact_cols = ("unix_date(date) AS day", "unhex(sha2(title, 256)) AS title")
        df = materialize(
            listings.selectExpr(
                "id", "place", *compact_cols, "exact_area", "area_m2", "unit_price"
            ),
            "sized",
        )
        place_sizes = materialize(self._place_sizes(df), "places")
        max_period_rows, total_rows = place_sizes.selectExpr(
            "max(largest_period)", "sum(size)"
        ).first()

        # Most tiles are small, so a task searches a bundle of them at once.
        cores = task_count(df.sparkSession)
        count = self.count
        days = self.days
        num_bundles = max(4 * cores, (total_rows or 0) // self.tile_rows)
        num_partitions = max(cores, num_bundles // _BUNDLES_PER_TASK)
        if (max_period_rows or 0) > self.tile_rows:
            skewed_places = place_sizes.filter(
                f"largest_period > {self.tile_rows}"
            ).select("place", "largest_day")
            split = self._split_periods(
                skew_safe_join(df, skewed_places, ["place"]), num_partitions
            )
            unsplit = self._whole_periods(
                skew_safe_join(df, skewed_places, ["place"], "left_anti")
            )
            tiled = unsplit.union(split.select(*unsplit.columns))
        else:
            tiled = self._whole_periods(df)
        return (
            tiled.selectExpr(
                "id",
                "is_subject",
                "title",
                "area_m2",
                "unit_price",
                "concat_ws('/', period, band, shard, place) AS tile",
                f"day - period * {self.days} AS day",
                "CAST(exact_area AS BIGINT) AS whole",
                f"CAST(exact_area % 1 * {FRACTION_UNIT}BD AS BIGINT) AS fraction",
            )
            .selectExpr("*", f"pmod(xxhash64(tile), {num_bundles}) AS bundle")
            .repartition(num_partitions, "bundle")
            .groupBy("bundle")
            .applyInArrow(
                lambda bundle: search_tiles(bundle, count, days), _RESULT_SCHEMA
            )
        )

    def _subjects(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", f"floor(day / {self.days}) AS period", "true AS is_subject"
        )

    def _offers(self, df: DataFrame) -> DataFrame:
        period_expr = f"explode(sequence(floor((day + 1) / {self.days}), floor(day / {self.days}) + 1)) AS period"
        return df.filter("unit_price IS NOT NULL").selectExpr(
            "*", period_expr, "false AS is_subject"
        )

    def _whole_periods(self, df: DataFrame) -> DataFrame:
        return (
            self._subjects(df)
            .union(self._offers(df))
            .selectExpr("*", "0 AS band", "0 AS shard")
        )

    def _place_sizes(self, df: DataFrame) -> DataFrame:
        """Count subjects plus offers per place: in total (``size``), and in its ``largest_period`` and ``largest_day``."""
        day_counts = self._whole_periods(df).groupBy(*_PERIOD_KEYS, "day").count()
        period_counts = day_counts.groupBy(*_PERIOD_KEYS).agg(
            expr("sum(count) AS size"), expr("max(count) AS largest")
        )
        return period_counts.groupBy("place").agg(
            expr("sum(size) AS size"),
            expr("max(size) AS largest_period"),
            expr("max(largest) AS largest_day"),
        )

    def _split_periods(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Assign a ``band`` and ``shard`` to subjects and offers, replicating offers to every tile that may need them."""
        df = df.selectExpr("*", f"floor(ln(area_m2) * {_BINS_PER_LOG_UNIT}) AS bin")
        bands = materialize(self._bands(df), "bands")
        band_expr = "size(filter(borders, border -> border <= {}))".format
        subjects = (
            skew_safe_join(self._subjects(df), bands, _PERIOD_KEYS)
            .selectExpr("*", f"{band_expr('bin')} AS band")
            .selectExpr("*", "pmod(xxhash64(id), shards[band]) AS shard")
        )
        offers = (
            skew_safe_join(
                self._offers(self._with_reach(df, num_partitions)), bands, _PERIOD_KEYS
            )
            .selectExpr(
                "*",
                f"explode(sequence({band_expr('lowest')}, {band_expr('highest')})) AS band",
            )
            .filter("shards[band] > 0")
            .selectExpr("*", "explode(sequence(0, shards[band] - 1)) AS shard")
        )
        return subjects.union(offers.select(*subjects.columns))

    def _bands(self, df: DataFrame) -> DataFrame:
        """Compute each period's ``borders`` (start bins of all bands but the first) and ``shards`` (count per band)."""
        return (
            self._whole_periods(df)
            .groupBy(*_PERIOD_KEYS, "bin")
            .agg(
                expr("count_if(is_subject) AS subjects"),
                expr("count_if(NOT is_subject) AS offers"),
            )
            .selectExpr(
                "*",
                f"(sum(offers) {over(_PERIOD_KEYS, ['bin'])} - offers) DIV {self.tile_rows} AS band",
            )
            .groupBy(*_PERIOD_KEYS, "band")
            .agg(
                expr(
                    f"struct(min(bin) AS bin, ceil(sum(subjects) / {self.tile_rows}) AS shards) AS extent"
                )
            )
            .groupBy(*_PERIOD_KEYS)
            .agg(expr("sort_array(collect_list(extent)) AS bands"))
            .selectExpr(
                *_PERIOD_KEYS,
                "slice(bands.bin, 2, size(bands)) AS borders",
                "bands.shards AS shards",
            )
        )

    def _contenders(
        self, offers: DataFrame, keys: list[str], order_by: list[str]
    ) -> DataFrame:
        """Keep the offers that can rank in their group's top ``count`` when any single title is excluded."""
        per_title = top_per_group(
            offers, [*keys, "title"], order_by, self.count, "_rank"
        ).drop("_rank")
        return top_per_group(per_title, keys, order_by, 2 * self.count, "_rank").drop(
            "_rank"
        )

    def _with_reach(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Return the candidate offers, with the ``lowest`` and ``highest`` bin in which each can be selected.

        An offer's range ends after ``count`` same-day offers with its title, or twice as many title changes.
        Beyond that, every listing has ``count`` better candidates. Pruning against a subset of a day's offers also
        holds for the full day, so skewed days are salted into parts. All windows share a single shuffle.
        """
        day_keys = ["place", "day", "part"]
        salt = f"pmod(xxhash64(id), ceil(largest_day / {self.tile_rows})) AS part"
        offers = (
            df.filter("unit_price IS NOT NULL")
            .selectExpr("*", salt)
            .repartition(num_partitions, *day_keys)
        )
        offers = self._contenders(offers, [*day_keys, "exact_area"], ["id"])
        frame = (
            f"RANGE BETWEEN {2 * self.count} FOLLOWING AND {2 * self.count} FOLLOWING"
        )
        for name, sign, direction in [("highest", 1, "ASC"), ("lowest", -1, "DESC")]:
            order_by = [f"exact_area {direction}", "id DESC"]
            signed_bin = f"{sign} * bin"
            bound = f"""least(lead({signed_bin}, {self.count}) {over([*day_keys, "title"], order_by)},
                              min({signed_bin}) {over(day_keys, [f"title_changes {frame}"])},
                              {_BIN_SENTINEL})"""
            offers = (
                offers.selectExpr(
                    "*", f"title <> lag(title) {over(day_keys, order_by)} AS is_change"
                )
                .selectExpr(
                    "*",
                    f"count_if(is_change) {over(day_keys, order_by)} AS title_changes",
                )
                .selectExpr(*offers.columns, f"{sign} * {bound} AS {name}")
            )
        return offers
