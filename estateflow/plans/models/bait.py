"""Detection of bait listings, which are posted to attract calls rather than to sell the advertised property.

No training labels are available, so scoring uses rules that a moderator can interpret. Each signal is
scored from 0 to 1, and the signals are combined as independent probabilities (noisy-OR).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estateflow.catalog import job
from estateflow.operators.joins import join_summary
from estateflow.operators.listings import filter_ad_posts, with_feed
from estateflow.operators.numbers import with_numeric_columns
from estateflow.operators.quantiles import exact_quantiles
from estateflow.plans.market.prices import OUTLIER_FACTOR, OUTLIER_MIN_GROUP
from estateflow.plans.models.attributes import TITLE_AREA, TITLE_BEDROOMS
from estateflow.plans.store.quality import CONTRADICTS_SHOWN_PRICE
from estateflow.schemas import AD_KEY, PLACE_KEY
from estateflow.sources.tables import read_market
from estateflow.workspace import materialize


def _ramp(expr: str, zero_at: float, one_at: float) -> str:
    return f"greatest(0D, least(1D, coalesce(({expr} - {zero_at}D) / ({one_at}D - {zero_at}D), 0D)))"


# Signal name -> (bait probability from this signal alone at full strength, SQL expression for its score).
BAIT_SIGNALS = {
    # Ignore extreme low outliers: a price in the wrong unit is a data entry error, not bait.
    "too_cheap": (
        0.5,
        _ramp(
            f"if({OUTLIER_FACTOR} * unit_price >= usual, unit_price / usual, NULL)",
            0.7,
            0.4,
        ),
    ),
    "stock_wording": (0.3, _ramp("log2(properties_with_title)", 1, 5)),
    "restless": (0.35, _ramp("posting_days_in_month", 2, 6)),
    "contradictory": (0.4, _ramp("contradictions", 0, 2)),
}

_CONTRADICTIONS = (
    CONTRADICTS_SHOWN_PRICE,
    f"{TITLE_BEDROOMS} <> bedroom_count",
    f"abs({TITLE_AREA} - area_m2) > 1 + area_m2 / 10",
)


def score_bait(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    """Compute per-signal scores and a combined ``bait_score`` from 0 to 1 for each listing in a configured feed.

    ``too_cheap``      the unit price is well below the median for its location, kind and year
    ``stock_wording``  the title is reused across many addresses and areas
    ``restless``       the ad was posted on many days in the same month
    ``contradictory``  the price, area or bedroom count conflicts with the displayed unit price or the title
    """
    df = with_numeric_columns(
        with_feed(listings, feeds),
        "unit_price",
        "shown_unit_price",
        "area_m2",
        "bedroom_count",
    )
    df = df.fillna("", ["address", "area"]).selectExpr(
        "id",
        *AD_KEY,
        "deal",
        "city",
        "kind",
        "date",
        "year(date) AS year",
        "trunc(date, 'month') AS month",
        "unit_price",
        f"{' + '.join(f'if({check}, 1, 0)' for check in _CONTRADICTIONS)} AS contradictions",
    )
    df = materialize(df, "evidence")

    peer_keys = [*PLACE_KEY, "kind", "year"]
    located_listings = df.filter("address <> '' AND date IS NOT NULL")
    medians = exact_quantiles(
        located_listings, peer_keys, "unit_price", {"usual": 0.5}, "peers"
    )
    titles = (
        filter_ad_posts(df)
        .groupBy("title")
        .agg(F.expr("count(DISTINCT address, area) AS properties_with_title"))
    )
    reposts = (
        filter_ad_posts(df)
        .groupBy(*AD_KEY, "month")
        .agg(F.expr("count(DISTINCT date) AS posting_days_in_month"))
    )

    df = join_summary(
        df, medians.filter(f"peers >= {OUTLIER_MIN_GROUP}"), peer_keys, "left"
    )
    df = join_summary(df, titles.filter("properties_with_title > 1"), ["title"], "left")
    df = join_summary(
        df, reposts.filter("posting_days_in_month > 1"), [*AD_KEY, "month"], "left"
    )
    not_bait_prob = " * ".join(
        f"(1 - {prob}D * {name})" for name, (prob, _) in BAIT_SIGNALS.items()
    )
    signal_scores = df.selectExpr(
        "id", "feed", *(f"{expr} AS {name}" for name, (_, expr) in BAIT_SIGNALS.items())
    )
    return signal_scores.selectExpr("*", f"1 - {not_bait_prob} AS bait_score")


@job
def bait_listing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score listings for bait based on low prices, reused titles, frequent reposts and inconsistent fields."""
    return score_bait(*read_market(spark, data_dir))
