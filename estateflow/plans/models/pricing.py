"""Models for asking prices, price ranges of negotiable listings and price cut probability."""

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, expr

from estateflow.catalog import job
from estateflow.functions.text import normalize_place_name
from estateflow.operators.joins import skew_safe_join, join_summary
from estateflow.operators.listings import get_latest_posts, get_priced_posts, with_feed
from estateflow.operators.numbers import with_numeric_columns
from estateflow.operators.ordering import over
from estateflow.operators.quantiles import exact_quantiles
from estateflow.plans.models.token_model import (
    LOGISTIC_LOSS,
    LinearModel,
    fit_linear,
    huber_loss,
    tags,
    title_words,
    deduplicate_examples,
)
from estateflow.schemas import AD_KEY
from estateflow.sources.tables import read_market
from estateflow.workspace import materialize

TRAIN_BEFORE = datetime.date(2024, 1, 1)
CUTS_TRAIN_BEFORE = datetime.date(2023, 7, 1)

# Log unit price residuals larger than this may be data entry errors and are downweighted.
HUBER_DELTA = 0.3
# Fallbacks for a deal type with no history: a unit price in VND and its multiplicative error margin.
UNKNOWN_UNIT_PRICE = 1_000_000
UNKNOWN_ERROR_FACTOR = 2

_PRICE_TOKEN_FAMILIES = ("market", "kind", "place", "word", "quarter")
_PRICE_NUMERIC_FEATURES = ("log_area", "months")
_PRICE_EXAMPLE_COLUMNS = (
    "deal",
    "city",
    "kind",
    "date",
    "unit_price",
    "place",
    "wording",
    "log_area",
)


def build_price_features(listings: DataFrame, *extra_cols: str) -> DataFrame:
    """Build price model features from listings that have feed columns, ``area_m2`` and ``unit_price``.

    Title words are joined into one string, ``wording``, which is much cheaper to store and compare than a token array.
    """
    df = listings.withColumns(
        {"place": normalize_place_name("address"), "words": title_words()}
    )
    derived = ("array_join(words, ' ') AS wording", "ln(area_m2 / 100) AS log_area")
    return df.selectExpr(
        "id",
        "deal",
        "city",
        "kind",
        "date",
        "area_m2",
        "unit_price",
        "place",
        *derived,
        *extra_cols,
    )


@dataclass(frozen=True)
class PriceModel:
    """Hedonic model of log unit price: a baseline per deal and kind, adjusted for location, size, time and title."""

    levels: DataFrame
    shifts: LinearModel
    before: datetime.date

    @classmethod
    def fit(
        cls, features: DataFrame, feeds: DataFrame, cutoff: datetime.date
    ) -> "PriceModel":
        """Fit the model on the priced rows from ``build_price_features`` dated before ``cutoff``."""
        labeled = features.filter(f"date < DATE '{cutoff}' AND unit_price IS NOT NULL")
        train = deduplicate_examples(labeled.select(*_PRICE_EXAMPLE_COLUMNS))
        medians = exact_quantiles(
            train, ["deal", "kind"], "unit_price", {"median": 0.5}, "count"
        )
        level = f"coalesce(ln(median), avg(ln(median)) OVER (PARTITION BY deal), ln({UNKNOWN_UNIT_PRICE})) AS level"
        levels = skew_safe_join(
            feeds.select("deal", "kind").distinct(), medians, ["deal", "kind"], "left"
        )
        levels = materialize(levels.selectExpr("deal", "kind", level), "price_levels")

        train = cls._with_inputs(train, levels, cutoff).selectExpr(
            "*", "ln(unit_price) - level AS label"
        )
        residual_model = fit_linear(
            train,
            _PRICE_TOKEN_FAMILIES,
            _PRICE_NUMERIC_FEATURES,
            huber_loss(HUBER_DELTA),
            penalty=1,
            steps=4,
        )
        return cls(levels, residual_model, cutoff)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the ``expected`` log unit price, which never depends on the row's own price."""
        scored = self.shifts.predict(
            self._with_inputs(features, self.levels, self.before)
        )
        return scored.selectExpr(
            "* EXCEPT (level, months, score)", "level + score AS expected"
        )

    @staticmethod
    def _with_inputs(
        features: DataFrame, levels: DataFrame, cutoff: datetime.date
    ) -> DataFrame:
        # Extrapolate the trend at most one year ahead. Undated listings are treated as dated at the cutoff.
        months = f"greatest(-120, least(12, coalesce(datediff(date, DATE '{cutoff}'), 0) / 30)) AS months"
        # Each market has a quarterly offset from the trend. Future dates reuse the last training quarter's offset.
        quarter_tokens = tags(
            quarter="array(deal, city, string(least(-1, floor(months / 3))))"
        )
        inputs = (
            skew_safe_join(features, levels, ["deal", "kind"])
            .fillna(0, ["log_area"])
            .selectExpr("*", months)
        )
        category_tokens = tags(
            market="array(deal, city)",
            kind="array(deal, kind)",
            place="array(city, place)",
        )
        word_tokens = expr(
            "transform(array_remove(split(wording, ' '), ''), word -> concat('word=', deal, ' ', word))"
        )
        return inputs.withColumn(
            "tokens", concat(category_tokens, word_tokens, quarter_tokens)
        )


def _materialize_features_with_area(listings: DataFrame, feeds: DataFrame) -> DataFrame:
    parsed = with_numeric_columns(
        with_feed(listings, feeds), "area_m2", "unit_price", "price_vnd", "price_basis"
    )
    return materialize(
        build_price_features(
            parsed.filter("area_m2 IS NOT NULL"), "price_vnd", "price_basis"
        ),
        "features",
    )


def predict_prices(
    listings: DataFrame, feeds: DataFrame, cutoff: datetime.date = TRAIN_BEFORE
) -> DataFrame:
    """Predict prices for listings with an area dated on or after ``cutoff``, training on earlier listings."""
    features = _materialize_features_with_area(
        listings.filter("date IS NOT NULL"), feeds
    )
    scored = PriceModel.fit(features, feeds, cutoff).predict(
        features.filter(f"date >= DATE '{cutoff}'")
    )
    return scored.selectExpr(
        "id", "price_vnd AS actual_vnd", "area_m2 * exp(expected) AS predicted_vnd"
    )


@job
def asking_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on listings dated before 2024 and predict asking prices for later listings."""
    return predict_prices(*read_market(spark, data_dir))


def predict_ranges(
    listings: DataFrame,
    feeds: DataFrame,
    cutoff: datetime.date = TRAIN_BEFORE,
    coverage: float = 0.8,
    calibration_days: int = 90,
) -> DataFrame:
    """Predict price intervals for negotiable listings and, for validation, priced listings from ``cutoff`` onwards.

    Interval width is calibrated with a backtest that holds out the last ``calibration_days`` before the cutoff.
    Each deal type's margin is the ``coverage`` quantile of its absolute log errors on the holdout set.
    """
    features = _materialize_features_with_area(listings, feeds)
    holdout_start = cutoff - datetime.timedelta(days=calibration_days)
    holdout = deduplicate_examples(
        features.filter(f"date >= DATE '{holdout_start}' AND date < DATE '{cutoff}'")
    )
    backtest = PriceModel.fit(features, feeds, holdout_start).predict(holdout)
    margins = exact_quantiles(
        backtest,
        ["deal"],
        "abs(ln(unit_price) - expected)",
        {"margin": coverage},
        "count",
    )

    to_score = features.filter(
        f"price_basis = 'negotiable' OR (price_vnd IS NOT NULL AND date >= DATE '{cutoff}')"
    )
    margin = f"coalesce(margin, ln({UNKNOWN_ERROR_FACTOR}))"
    scored = PriceModel.fit(features, feeds, cutoff).predict(to_score)
    return join_summary(scored, margins, ["deal"], "left").selectExpr(
        "id",
        "price_vnd AS actual_vnd",
        f"area_m2 * exp(expected - {margin}) AS low_vnd",
        f"area_m2 * exp(expected + {margin}) AS high_vnd",
    )


@job
def hidden_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict 80% price intervals for negotiable listings and, for validation, priced listings from 2024 onwards."""
    return predict_ranges(*read_market(spark, data_dir))


def _with_price_premium(scored: DataFrame) -> DataFrame:
    """Add ``markup``: the premium over the predicted price minus the previous month's mean, in units of about 10%.

    Subtracting the mean corrects for market drift after training, which would make every later ad look overpriced.
    """
    premium = "10 * greatest(-0.5D, least(0.5D, ln(unit_price) - expected))"
    posts = scored.selectExpr(
        "*",
        f"if(unit_price IS NULL, NULL, {premium}) AS excess",
        "trunc(date, 'month') AS month",
    )
    lagged_means = posts.groupBy("deal", expr("add_months(month, 1) AS month")).agg(
        expr("avg(excess) AS usual")
    )
    joined = join_summary(posts, lagged_means, ["deal", "month"], "left")
    return joined.selectExpr("*", "coalesce(excess - coalesce(usual, 0), 0) AS markup")


def predict_cuts(
    listings: DataFrame, feeds: DataFrame, cutoff: datetime.date = CUTS_TRAIN_BEFORE
) -> DataFrame:
    """Predict the probability of a price cut in the second post of reposted ads first seen on or after ``cutoff``.

    Features come only from the first post: its title words, deal type and premium over the predicted price.
    Both the price model and the classifier are trained only on data from before the cutoff.
    """
    ad_window = over(AD_KEY, ["date"])
    first_posts = (
        get_latest_posts(
            get_priced_posts(with_feed(listings, feeds), "area_m2", "unit_price"),
            per=["date"],
        )
        .selectExpr(
            "*",
            f"row_number() {ad_window} AS post",
            f"lead(date) {ad_window} AS second_date",
            f"lead(price_vnd) {ad_window} < price_vnd AS was_cut",
        )
        .filter("post = 1")
    )
    features = materialize(
        build_price_features(first_posts, "words", "second_date", "was_cut"), "features"
    )
    price_predictions = materialize(
        PriceModel.fit(features, feeds, cutoff).predict(features).drop("tokens"),
        "priced",
    )
    reposted = _with_price_premium(price_predictions).filter("second_date IS NOT NULL")
    tokens = "array_append(transform(words, word -> 'word=' || word), 'deal=' || deal) AS tokens"
    reposted = materialize(
        reposted.selectExpr("id", "date", "second_date", "was_cut", tokens, "markup"),
        "reposted",
    )

    train = reposted.filter(f"second_date < DATE '{cutoff}'").selectExpr(
        "*", "CAST(was_cut AS DOUBLE) AS label"
    )
    model = fit_linear(
        train, ["word", "deal"], ["markup"], LOGISTIC_LOSS, penalty=200, steps=2
    )
    scored = model.predict(reposted.filter(f"date >= DATE '{cutoff}'"))
    return scored.selectExpr(
        "id", "was_cut", "1 / (1 + exp(-score)) AS cut_probability"
    )


@job
def price_cut_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict from an ad's first post whether its next post will lower the price, for ads since July 2023."""
    return predict_cuts(*read_market(spark, data_dir))
