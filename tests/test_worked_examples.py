"""Tests that compare reports on small edge-case datasets with hand-calculated results."""

from collections import ChainMap
from datetime import date, datetime, timedelta

import pytest

from estateflow.catalog import all_jobs
from tests.awkward import HANOI, SAIGON, to_nfd, feed
from tests.support import assert_same_rows, write_tables

JOBS = all_jobs()
FEEDS = [feed("s"), feed("r", "rent"), feed("north", city=HANOI)]
RUN_DATE = date(2024, 3, 10)


def day(offset):
    """Return the date `offset` days after 1 January 2023."""
    return date(2023, 1, 1) + timedelta(offset)


def listing(thousands=100, **values):
    """Build a listing with a default area of one square metre, so its unit price equals its price."""
    defaults = dict(
        feed="s",
        title="t",
        address="A",
        area="1 m²",
        date=day(0),
        loaded_at=datetime(2023, 1, 1),
    )
    return {**defaults, "price": f"{thousands} nghìn", **values}


def card(page_num, card_pos=0, **values):
    defaults = dict(
        feed="s", run_date=RUN_DATE, title="t", location=f"A, {HANOI}", day="10/03/2024"
    )
    return {
        **defaults,
        "page_num": page_num,
        "card_pos": card_pos,
        "fetched_at": datetime(2024, 3, 11, 0, 5),
        **values,
    }


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, columns, expected, listings=(), **tables):
        listings = [{"id": f"{index:02}", **row} for index, row in enumerate(listings)]
        result_df = JOBS[job_name](
            spark, write_tables(tmp_path, feeds=FEEDS, listings=listings, **tables)
        )
        assert_same_rows(
            result_df.select(columns.split()),
            [dict(zip(columns.split(), row)) for row in expected],
        )

    return assert_job_output


def test_recover_card_dates(check):
    raw_dates = [
        "?",
        "8/3/2024",
        "",
        "31/02/2024",
        "08/03/2024",
        None,
        "7/3/2024",
        " 06/03/24",
        "2024-03-05",
        "Hôm qua",
    ]
    expected = [
        (0, None, None),
        (2, date(2024, 3, 8), "neighbours"),
        (3, date(2024, 3, 8), "neighbours"),
        (5, None, None),
        (7, date(2024, 3, 6), "other_format"),
        (8, date(2024, 3, 5), "other_format"),
        (9, date(2024, 3, 10), "relative_day"),
    ]
    cards = [card(1, pos, day=raw_date) for pos, raw_date in enumerate(raw_dates)]
    check("recover_card_dates", "card_pos date evidence", expected, raw_cards=cards)


def test_outliers_use_strict_5x_median_threshold_and_min_group_size_of_5(check):
    prices = [501, "19,999", 500, 20, 100, 100, 100]
    rows = [
        *map(listing, prices),
        *(listing(price, address="B") for price in (1, 100, 100, 100)),
    ]
    expected = [("00", "high", 100_000.0, 7), ("01", "low", 100_000.0, 7)]
    check("price_outliers", "id side group_median group_size", expected, rows)


def test_corrects_price_magnitude_errors(check):
    suspect_rows = [
        listing(105_000, price_per_m2="100 nghìn/m²"),
        listing(105_001, price_per_m2="100 nghìn/m²"),
        listing(900, price_per_m2="900 nghìn/m²"),
        listing("1.999,995"),
        listing(2001),
        listing(5),
    ]
    expected = [
        ("00", -3, 105_000, "shown_unit_price"),
        ("01", None, None, "none"),
        ("02", 0, 900_000, "shown_unit_price"),
        ("03", -1, 200_000, "district_median"),
        ("04", None, None, "none"),
        ("05", 1, 50_000, "district_median"),
    ]
    check(
        "correct_unit_slips",
        "id power corrected_unit_price evidence",
        expected,
        suspect_rows + [listing()] * 9,
    )


def test_time_on_market_splits_periods_only_on_gaps_over_30_days(check):
    rows = [
        *(listing(date=day(offset)) for offset in (0, 0, 30, 61)),
        listing(title="", date=day(91)),
    ]
    expected = [(day(0), day(30), 31, 2, False), (day(61), day(61), 1, 1, True)]
    check(
        "time_on_market",
        "first_date last_date days_listed posting_days is_open",
        expected,
        rows,
    )


def test_survival_curves_treat_open_periods_as_right_censored(check):
    offsets_by_title = dict(a=[0], b=[0, 9], open=[91, 100], c=[0, 19], d=[0, 29])
    rows = [
        listing(title=title, date=day(offset))
        for title, offsets in offsets_by_title.items()
        for offset in offsets
    ]
    expected = [(1, 5, 1, 0.8), (10, 4, 1, 0.6), (20, 2, 1, 0.3), (30, 1, 1, 0.0)]
    check("ad_survival_curves", "days_listed at_risk ended survival", expected, rows)


def test_price_history_starts_new_version_when_price_reverts(check):
    later_load_time = datetime(2023, 2, 1)
    posts = [(5, 0), (5, 1), (9, 2), (5, 400), (7, 400)]
    rows = [
        *(listing(price, date=day(offset)) for price, offset in posts),
        listing(4, date=day(2), loaded_at=later_load_time),
    ]
    expected = [
        (1, day(0), day(2), 5000, None),
        (2, day(2), day(400), 4000, -1000),
        (3, day(400), None, 5000, 1000),
    ]
    check(
        "ad_price_history",
        "version valid_from valid_to price_vnd change_vnd",
        expected,
        rows,
    )


def test_market_premium_uses_90_day_lookback_excluding_run_date(check):
    rows = [
        listing(price, date=RUN_DATE - timedelta(age))
        for age, price in {0: 900, 1: 100, 90: 300, 91: 900}.items()
    ]
    price_fields = dict(price="300 nghìn", area="1 m²")
    cards = [card(1, 0, **price_fields), card(1, 1, location="B", **price_fields)]
    expected = [(0, 2, 200_000.0, 1.5), (1, 0, None, None)]
    check(
        "new_card_market_premium",
        "card_pos market_count market_median premium",
        expected,
        rows,
        raw_cards=cards,
    )


def test_month_ratio_is_null_when_previous_month_is_missing(check):
    prices = {1: [1, 2, 3, 10], 2: [5], 4: [5]}
    rows = [
        listing(price, date=date(2023, month, 28))
        for month in prices
        for price in prices[month]
    ]
    expected = [
        (date(2023, 1, 1), 1750.0, 2500.0, 4750.0, None),
        (date(2023, 2, 1), 5000.0, 5000.0, 5000.0, 2.0),
        (date(2023, 4, 1), 5000.0, 5000.0, 5000.0, None),
    ]
    check("district_monthly_prices", "month p25 median p75 month_ratio", expected, rows)


def test_year_ratios_are_null_when_previous_year_is_missing(check):
    prices_by_date = {
        date(2021, 1, 1): 1,
        date(2023, 2, 28): 2,
        date(2023, 3, 1): 9,
        date(2024, 2, 29): 3,
        date(2024, 1, 1): 0,
    }
    expected = [
        (2021, 1, 1000.0, None, None),
        (2023, 1, 2000.0, None, None),
        (2024, 2, 3000.0, 2.0, 1.5),
    ]
    rows = [
        listing(price, date=post_date) for post_date, price in prices_by_date.items()
    ]
    check(
        "early_year_comparison",
        "year listing_count median_unit_price count_ratio price_ratio",
        expected,
        rows,
    )


def test_rental_yield(check):
    rows = [
        listing(100),
        listing(300),
        listing(1, feed="r"),
        listing(1, feed="r", address="B"),
    ]
    check(
        "rental_yield",
        "address kind sale_count rent_count gross_yield",
        [("A", "all", 2, 1, 0.06)],
        rows,
    )


def test_best_value_ranks_by_latest_price_then_date_then_id(check):
    posts = [
        ("a", 50, 0),
        ("a", 120, 1),
        ("b", 100, 0),
        ("c", 100, 1),
        ("d", 100, 1),
        ("e", 1, 0),
        ("f", 130, 0),
    ]
    posts += [("g", 140, 0), ("", 60, 0)]
    rows = [
        listing(price, title=title, date=day(offset), bedrooms="2 Phòng ngủ")
        for title, price, offset in posts
    ]
    check(
        "best_value_listings",
        "place id",
        enumerate(["03", "04", "02", "01", "06"], 1),
        rows,
    )


def test_phrase_premium_requires_at_least_20_listings(check):
    rows = [listing(400, title="VIEW - sông")] * 10 + [
        listing(100, title=to_nfd("view sông"))
    ] * 10
    rows += [listing(100, title="gần chợ")] * 19
    check(
        "title_phrase_premiums",
        "phrase listing_count premium",
        [("view sông", 20, 2.0)],
        rows,
    )


def test_market_rollup(check):
    rows = [
        listing(100),
        listing(900, area="3 m²"),
        listing(price="Giá thỏa thuận", address=None, title=""),
    ]
    expected = [
        ("deal", "", "", 4, 2, 0.25, 220_000.0),
        ("city", SAIGON, "", 4, 2, 0.25, 220_000.0),
        ("district", SAIGON, "A", 3, 2, 0.0, 220_000.0),
        ("district", SAIGON, "", 1, 0, 1.0, None),
    ]
    columns = (
        "level city address listing_count ad_count negotiable_share price_per_area"
    )
    check("market_rollup", columns, expected, [*rows, rows[0], listing(feed="retired")])


def test_rolling_weekly_sum_drops_counts_after_7_days(check):
    expected = [
        (day(0), 2, 1, 2, 2),
        *((day(offset), 0, 0, 2, 2) for offset in range(1, 7)),
        (day(7), 1, 0, 1, 3),
    ]
    rows = [listing(), listing(), listing(date=day(7))]
    check(
        "daily_supply_trend",
        "date listing_count new_ads sum_7d sum_28d",
        expected,
        rows,
    )


def test_top_authors_normalizes_names_and_breaks_ties_by_name(check):
    posts = [
        ("\xa0Zed ", "a"),
        ("zed", "a"),
        ("ZED", "b"),
        ("b", "a"),
        ("a", "a"),
        (" ", "a"),
        ("c", ""),
    ]
    expected = [(1, "zed", 2, 3, 0.5), (2, "a", 1, 1, 0.25), (3, "b", 1, 1, 0.25)]
    legacy_rows = [listing(author=author, title=title) for author, title in posts]
    check(
        "top_authors",
        "place author ad_count post_count ad_share",
        expected,
        legacy_listings=legacy_rows,
    )


def test_feed_overlap(check):
    titles_by_feed = dict(s="aabc", retired="ad", r="e")
    rows = [
        listing(feed=name, title=title)
        for name, titles in titles_by_feed.items()
        for title in [*titles, ""]
    ]
    columns = "feed_a feed_b shared_posts posts_a posts_b containment"
    check("feed_overlap", columns, [("retired", "s", 1, 2, 3, 0.5)], rows)


def test_cutoff_loss_audit(check):
    stale_fields = dict(day="09/03/2024")
    cards = [
        card(1, 0, location="B", **stale_fields),
        card(1, 1, **stale_fields),
        card(1, 2, day=""),
        card(2),
        card(3),
        card(3),
        card(5),
    ]
    expected = [(1, 1, 1, 1, 3), (2, 1, 2, 1, 2), (4, 1, 3, 1, 1)]
    check(
        "cutoff_loss_audit",
        "lanes stopped_lanes kept stale_kept fresh_lost",
        expected,
        raw_cards=cards,
    )


def test_repeated_cards_in_run(check):
    cards = [
        card(9),
        card(2, 1, price=""),
        card(2, 1, price=""),
        card(600),
        card(3, title="T"),
    ]
    cards += [card(4, title=""), card(5, title="")]
    expected = [(9, 2, 2, 1), (600, 3, 2, 1)]
    check(
        "repeated_cards_in_run",
        "page_num copy_no first_page first_pos",
        expected,
        raw_cards=cards,
    )


def test_duplicate_pages_require_same_card_order(check):
    pages = {1: "ab", 2: "ba", 3: "a", 4: "ab", 5: "ab"}
    cards = [
        card(page, page * pos, title=title)
        for page, titles in pages.items()
        for pos, title in enumerate(titles)
    ]
    check(
        "repeated_pages",
        "page_num same_as_page card_count",
        [(4, 1, 2), (5, 1, 2)],
        raw_cards=cards,
    )


def test_out_of_order_cards_must_be_older_or_newer_than_both_neighbours(check):
    day_by_page = {1: 10, 2: 8, 3: 0, 700: 10, 701: 9, 702: 9, 703: 10}
    cards = [
        card(page, day=f"{day_of_month}/3/2024")
        for page, day_of_month in day_by_page.items()
    ]
    expected = [(2, "older", True), (700, "newer", False)]
    check("out_of_order_cards", "page_num finding is_stop", expected, raw_cards=cards)


def test_run_over_run_changes(check):
    previous_cards = [
        card(1, pos, title=title, price="1", run_date=date(2024, 3, 7))
        for pos, title in enumerate("abc")
    ]
    current_cards = [
        card(1, pos, title=title, price=price)
        for pos, (title, price) in enumerate(["a1", "b2", "a9", ("d", None)])
    ]
    expected = [
        ("b", "repriced", "1", "2"),
        ("c", "vanished", "1", None),
        ("d", "appeared", None, ""),
    ]
    check(
        "run_over_run_changes",
        "title change old_price new_price",
        expected,
        raw_cards=previous_cards + current_cards,
    )


def test_missing_page_ranges(check):
    cards = [card(page) for page in (3, 4, 6, 1030)]
    expected = [(1, 2, 2), (5, 5, 1), (7, 1029, 1023)]
    check(
        "missing_page_ranges",
        "first_page last_page page_count",
        expected,
        raw_cards=cards,
    )


def test_district_matching_prefers_lowest_edit_distance_then_feed_city(check):
    canonical_districts = [
        (1, "Đông Á", HANOI),
        (2, "Đông Á", SAIGON),
        (3, "Đông An", HANOI),
    ]
    districts = [
        dict(district_id=district_id, district=name, city=city)
        for district_id, name, city in canonical_districts
    ]
    expected = [
        ("Q. DONG\xa0 a", 2, 0),
        ("dong an", 3, 0),
        ("dng a", 2, 1),
        ("dogn a", None, None),
        ("", None, None),
    ]
    rows = [listing(address=address or None) for address, _, _ in expected]
    check(
        "resolve_districts",
        "address district_id edits",
        expected,
        rows,
        districts=districts,
    )


def test_listing_quality_report(check):
    rows = [
        listing(0, title="🔥", area="0 m²", toilets=""),
        listing(price="2.5 tỷ", address="a", toilets="2 WC"),
    ]
    expected = [
        ("title", 0, 0, 2, 1),
        ("address", 0, 0, 2, 1),
        ("price", 0, 1, 2, 7),
        ("area", 0, 1, 2, 4),
        ("price_per_m2", 2, 0, 0, 0),
        ("bedrooms", 2, 0, 0, 0),
        ("toilets", 1, 0, 1, 4),
    ]
    check(
        "listing_quality_report",
        "field missing unreadable distinct_values max_length",
        expected,
        rows,
    )


def test_build_price_warehouse(check):
    invalid_fields = [
        dict(price="?"),
        dict(address="Nowhere at all"),
        dict(date=None),
        dict(feed="retired"),
    ]
    invalid_rows = [
        listing(**ChainMap(*invalid_fields[:count])) for count in (1, 2, 3, 4, 4)
    ]
    valid_rows = [listing(100, title=f"usual {index}") for index in range(30)]
    reject_reasons = [
        "unpriced",
        "no_district",
        "undated",
        "unknown_feed",
        "copy",
        "outlier",
    ]
    expected = [
        *(
            (f"{index:02}", status, None, None, None)
            for index, status in enumerate(reject_reasons)
        ),
        ("06", "corrected", "sale", 7, 110_000),
        *((f"{index:02}", "clean", "sale", 7, 100_000) for index in range(7, 37)),
    ]
    rows = [*invalid_rows, listing(3200), listing(110_000), *valid_rows]
    districts = [dict(district_id=7, district="A", city=SAIGON)]
    check(
        "build_price_warehouse",
        "id status deal district_id unit_price",
        expected,
        rows,
        districts=districts,
    )
