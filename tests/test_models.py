"""Tests for model accuracy on held-out listings, target leakage and edge-case handling."""

from datetime import date, datetime, timedelta
from functools import cache

import numpy as np
import pytest

from estateflow.catalog import all_jobs
from estateflow.operators import kmeans
from estateflow.plans.models.bait import BAIT_SIGNALS, score_bait
from estateflow.plans.models.forecast import forecast_counts
from estateflow.plans.models.pricing import predict_prices, build_price_features
from estateflow.plans.models.token_model import fit_classifier
from tests import awkward
from tests.support import create_df, stated_result, table_rows, write_tables

JOBS = all_jobs()
NEW_YEAR = datetime(2024, 1, 1)


@cache
def result(spark, data_dir, name):
    result_pdf = JOBS[name](spark, data_dir).toArrow().to_pandas(date_as_object=False)
    return result_pdf.set_index(
        "id" if "id" in result_pdf else ["deal", "city", "date"], verify_integrity=True
    ).sort_index()


@cache
def market(data_dir):
    return (
        stated_result(data_dir, "market_listings")
        .to_pandas(date_as_object=False)
        .set_index("id")
        .sort_index()
    )


def test_price_features_store_tokens_as_single_string(spark):
    listing_df = spark.sql(
        """SELECT 'a' id, 'sale' deal, 'Huế' city, 'flat' kind, DATE '2023-01-01' date, 100D area_m2, 5L unit_price,
                  'Quận Ba' address, 'Bán nhà 50m2, nhà đẹp' title"""
    )
    features_df = build_price_features(listing_df)
    assert not [name for name, dtype in features_df.dtypes if dtype.startswith("array")]
    assert features_df.select("place", "wording").collect() == [("ba", "bán nhà đẹp")]


def test_ads_with_price_cuts_have_higher_cut_probability(spark, sample_dir):
    scores_pdf = result(spark, sample_dir, "price_cut_propensity")
    positive_scores, negative_scores = (
        scores_pdf.cut_probability[scores_pdf.was_cut == label].to_numpy()
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.6


def test_bedroom_imputation_beats_median_baseline(spark, sample_dir):
    result_pdf = result(spark, sample_dir, "impute_bedrooms").dropna()
    mae = (result_pdf.predicted_bedrooms - result_pdf.actual_bedrooms).abs().mean()
    assert (
        mae
        < 0.4
        * (result_pdf.actual_bedrooms.median() - result_pdf.actual_bedrooms)
        .abs()
        .mean()
    )


def test_property_kind_accuracy_exceeds_90_percent(spark, sample_dir):
    result_pdf = result(spark, sample_dir, "classify_property_kind").dropna()
    assert (result_pdf.feed_kind == result_pdf.predicted_kind).mean() > 0.9


@pytest.mark.parametrize(
    ("name", "since", "change", "predictions"),
    [
        (
            "asking_price_model",
            date(2024, 1, 1),
            dict(price="1 tỷ", price_per_m2="1 tr/m²"),
            ["predicted_vnd"],
        ),
        (
            "hidden_price_ranges",
            date(2024, 1, 1),
            dict(price="Giá thỏa thuận"),
            ["low_vnd", "high_vnd"],
        ),
        (
            "impute_bedrooms",
            date(2024, 1, 1),
            dict(bedrooms="9 Phòng ngủ"),
            ["predicted_bedrooms"],
        ),
        (
            "supply_forecast",
            date(2024, 2, 1),
            dict(date=date(2024, 2, 2)),
            ["forecast_count"],
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, awkward_dir, tmp_path, name, since, change, predictions
):
    listings = table_rows(awkward_dir, "listings")
    modified_listings = [
        dict(row, **change) if row["date"] and row["date"] >= since else row
        for row in listings
    ]
    before_pdf = result(spark, awkward_dir, name)[predictions]
    after_pdf = result(
        spark,
        write_tables(tmp_path, listings=modified_listings, feeds=awkward.FEEDS),
        name,
    )[predictions]
    np.testing.assert_allclose(after_pdf.loc[before_pdf.index], before_pdf, rtol=1e-9)


@pytest.fixture(scope="module")
def flooded_dir(sample_dir, tmp_path_factory):
    """Write the sample data with duplicates of one mispriced listing making up a third of all rows."""
    listings = table_rows(sample_dir, "listings")
    flats_pdf = market(sample_dir).query("kind == 'flat'").dropna()
    original = next(row for row in listings if row["id"] == flats_pdf.index[0])
    mispriced = dict(
        original, price="900 tỷ", bedrooms="9 Phòng ngủ", date=date(2023, 12, 30)
    )
    duplicates = [dict(mispriced, id=f"copy {i}") for i in range(len(listings) // 2)]
    feeds = table_rows(sample_dir, "feeds")
    return write_tables(
        tmp_path_factory.mktemp("flooded"), listings=listings + duplicates, feeds=feeds
    )


def test_price_model_learns_high_cardinality_and_expensive_places_despite_outliers(
    spark,
):
    # Synthetic listings: the price depends only on the place, and one in fifty has a 1000x data-entry error.
    rng = np.random.default_rng(0)
    base_prices = {
        f"place {i}": 5000 * np.exp(rng.normal(0, 0.4)) for i in range(3000)
    } | {"dear": 8 * 5000}
    places = [*list(base_prices) * 5, *["dear"] * 20]

    def build_listing(index, place, year, error_factor=1):
        price = round(base_prices[place] * np.exp(rng.normal(0, 0.1)) * error_factor)
        display_fields = dict(
            address=place, price=f"{price} triệu", area="50 m²", title="Bán nhà"
        )
        return dict(
            display_fields,
            id=f"{place}/{year}/{index}",
            feed="flats",
            date=date(year, 1 + index % 12, 1),
        )

    train_rows = [
        build_listing(i, place, 2023, 1000 if i % 50 == 0 else 1)
        for i, place in enumerate(places)
    ]
    listings_df = create_df(
        spark,
        "listings",
        [*train_rows, *(build_listing(0, place, 2024) for place in base_prices)],
    )
    result_pdf = (
        predict_prices(listings_df, create_df(spark, "feeds", awkward.FEEDS))
        .toPandas()
        .set_index("id")
    )
    model_error, baseline_error = (
        np.log(prediction / result_pdf.actual_vnd).abs().median()
        for prediction in (result_pdf.predicted_vnd, 5000e6)
    )
    assert model_error < 0.45 * baseline_error
    assert result_pdf.predicted_vnd["dear/2024/0"] == pytest.approx(
        base_prices["dear"] * 1e6, rel=0.15
    )


def test_classifier_learns_from_rare_tokens(spark):
    df = spark.range(5000).selectExpr(
        "id", "id % 3 AS label", "array('common', string(id)) AS tokens"
    )
    assert fit_classifier(df).predict(df).where("prediction <> label").isEmpty()


@pytest.mark.parametrize(
    ("surge_days", "expected"), [(range(1, 11), 1000), ([1], 100), ([4], 100)]
)
def test_forecast_follows_level_shift_and_ignores_single_day_spike(
    spark, surge_days, expected
):
    start_date = date(2024, 2, 1)
    daily_counts = [
        (
            "sale",
            "A",
            start_date - timedelta(days_ago),
            1000 if days_ago in surge_days else 100,
        )
        for days_ago in range(1, 400)
    ]
    counts_df = spark.createDataFrame(
        daily_counts, "deal string, city string, date date, listing_count bigint"
    )
    forecasts = [
        row.forecast_count for row in forecast_counts(counts_df, start_date).collect()
    ]
    assert np.mean(forecasts) == pytest.approx(expected, rel=0.05)


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_PASSES", 1)
    monkeypatch.setattr(kmeans, "SETTLED_SHARE", -1)
    with pytest.raises(RuntimeError, match="not settled"):
        kmeans.cluster_points(
            spark.range(9).selectExpr(
                "0 AS group", "double(id) AS x", "double(id % 3) AS y"
            ),
            2,
        )


def test_each_bait_signal_increases_score(spark):
    base_listing = dict(
        feed="flats", address="A", price="5 tỷ", area="50 m²", date=date(2024, 1, 1)
    )
    listings = [
        *(dict(base_listing, id=f"plain {n}", title=f"Căn số {n}") for n in range(20)),
        dict(base_listing, id="slip 0", title="Nhầm đơn vị", price="5 triệu"),
        dict(
            base_listing, id="empty 0", address=None, price=None, area=None, date=None
        ),
        dict(base_listing, id="too_cheap 0", title="Rất rẻ", price="1,5 tỷ"),
        dict(
            base_listing,
            id="contradictory 0",
            title="Căn 90m2",
            price_per_m2="55 tr/m²",
        ),
        *(
            dict(
                base_listing,
                id=f"restless {n}",
                title="Đăng lại",
                date=date(2024, 1, n),
            )
            for n in range(1, 8)
        ),
        *(
            dict(base_listing, id=f"stock_wording {n}", title="Bán nhà", address=str(n))
            for n in range(40)
        ),
    ]
    scores = score_bait(
        create_df(spark, "listings", listings), create_df(spark, "feeds", awkward.FEEDS)
    ).collect()
    assert len(scores) == len(listings)
    for row in scores:
        expected_signal = row.id.split()[0]
        assert {signal: row[signal] for signal in BAIT_SIGNALS} == {
            signal: float(signal == expected_signal) for signal in BAIT_SIGNALS
        }
        assert row.bait_score == pytest.approx(
            BAIT_SIGNALS[expected_signal][0] if expected_signal in BAIT_SIGNALS else 0
        )
