"""Tests for parsing prices, areas and room counts from display text."""

import random
from fractions import Fraction

from estateflow.operators.numbers import NUMBER_COLUMNS, with_numeric_columns
from tests.awkward import to_nfd
from tests.support import create_df, get_row_key, records

# Synthetic, often deliberately malformed price and area text, then the expected basis, price, area and unit price.
CASES = [
    ("5,2 tỷ", "64,5 m²", "total", 5_200_000_000, 64.5, 80_620_155),
    ("1.250\xa0triệu", "1.250 m²", "total", 1_250_000_000, 1250.0, 1_000_000),
    ("12 tr / tháng\n", " 3 0m²", "month", 12_000_000, 30.0, 400_000),
    ("45 triệu/m²", "50,1 m²", "m2", 2_254_500_000, 50.1, 45_000_000),
    ("45 triệu/m²", "", "m2", None, None, None),
    ("0,0015 nghìn", "4 m²", "total", 2, 4.0, 1),
    (
        "0,00049999999999999999999999999999999999999999 nghìn",
        "0 m²",
        "total",
        None,
        None,
        None,
    ),
    ("1.000.000 tỷ", "1.000.000.000.000.000 m²", "total", 10**15, 1e15, 1),
    ("1.000.000,000000001 tỷ", "1.000.000.000.000.000,1 m²", "total", None, None, None),
    ("9" * 60 + " tỷ/m²", "9" * 400 + " m²", "m2", None, None, None),
    (
        "999.999 tỷ/m²",
        "999.999.999.999.999 m²",
        "m2",
        None,
        999_999_999_999_999.0,
        None,
    ),
    ("0" * 60 + "7 tỷ", "0,00000000000000000001 m²", "total", 7 * 10**9, 1e-20, None),
    ("1.000.000 tỷ", "0,0000000000000001 m²", "total", 10**15, 1e-16, None),
    ("Giá thỏa thuận", "5x20", "negotiable", None, None, None),
    (None, None, "missing", None, None, None),
    ("2.5 tỷ", "1.25 m²", "unreadable", None, None, None),
    ("5 TỶ", "50m2", "unreadable", None, None, None),
    (to_nfd("5 tỷ"), "٥٠ m²", "unreadable", None, None, None),
]


def parse_numeric_columns(spark, rows):
    return records(
        with_numeric_columns(
            create_df(spark, "listings", rows).coalesce(1), *NUMBER_COLUMNS
        )
    )


def test_parses_prices_and_areas(spark):
    rows = parse_numeric_columns(
        spark, [dict(price=price, area=area) for price, area, *_ in CASES]
    )
    columns = ["price", "area", "price_basis", "price_vnd", "area_m2", "unit_price"]
    assert [get_row_key(row, columns) for row in rows] == CASES


def test_parses_room_counts(spark):
    expected_counts = {
        " 3 {} ": 3,
        "0 {}": 0,
        "007{}": 7,
        "1000 {}": None,
        "5+ {}": None,
        "{}": None,
    }
    rows = parse_numeric_columns(
        spark,
        [
            dict(bedrooms=template.format("Phòng ngủ"), toilets=template.format("WC"))
            for template in expected_counts
        ],
    )
    assert [(row["bedroom_count"], row["toilet_count"]) for row in rows] == [
        (n, n) for n in expected_counts.values()
    ]


def test_prices_have_no_floating_point_error(spark):
    rng = random.Random(1)

    def generate_decimal_text(digits, decimals):
        return f"{rng.randrange(1, 10**digits)},{rng.choice([5, 25, rng.randrange(10**decimals)])}"

    def round_half_up(value):
        return int(value + Fraction(1, 2))

    inputs = [
        (
            generate_decimal_text(rng.randint(1, 7), 9),
            generate_decimal_text(rng.randint(1, 5), 16),
        )
        for _ in range(2000)
    ]
    rows = parse_numeric_columns(
        spark,
        [dict(price=f"{rate} nghìn/m²", area=f"{area} m²") for rate, area in inputs],
    )
    for row, texts in zip(rows, inputs, strict=True):
        rate, area = (Fraction(text.replace(",", ".")) for text in texts)
        assert row["price_vnd"] == round_half_up(1000 * rate * area)
        assert row["unit_price"] == round_half_up(row["price_vnd"] / area)
