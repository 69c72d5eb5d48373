"""Extraction, parsing and validation of the listing cards on result pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, regexp_substr

from estateflow.functions.dates import parse_publication_date
from estateflow.functions.text import city, district, strip
from estateflow.operators.extraction import explode_records, find_records
from estateflow.operators.markup import Field, Selector
from estateflow.operators.ordering import first_per_group
from estateflow.schemas import CARD_FIELDS, CARD_KEY, PAGE_KEY, RUN_KEY

# Site-specific selectors for the card element, its fields, and the pagination links.
CARD_SELECTOR = Selector(classes="re__card-info")
CARD_LAYOUT = {
    "title": Field((Selector("span", "pr-title js__card-title"),)),
    "location": Field((Selector("div", "re__card-location"), Selector("span"))),
    "price": Field((Selector(classes="re__card-config-price js__card-config-item"),)),
    "area": Field((Selector(classes="re__card-config-area js__card-config-item"),)),
    "price_per_m2": Field(
        (Selector(classes="re__card-config-price_per_m2 js__card-config-item"),)
    ),
    "bedrooms": Field(
        (Selector(classes="re__card-config-bedroom js__card-config-item"),),
        "aria-label",
    ),
    "toilets": Field(
        (Selector(classes="re__card-config-toilet js__card-config-item"),), "aria-label"
    ),
    "day": Field(
        (Selector("span", "re__card-published-info-published-at"),), "aria-label"
    ),
}
PAGE_LINK_SELECTOR = Selector(classes="re__pagination-number")

# Run length is unbounded, so operations that depend on page order work in blocks of this many pages.
PAGES_PER_BLOCK = 512

# A card's page number and position packed into one BIGINT, which aggregates much faster than a struct.
CARD_ORDINAL = "shiftleft(CAST(page_num AS BIGINT), 32) + card_pos"


def get_latest_captures(captures: DataFrame) -> DataFrame:
    """Return the most recently fetched capture of each page."""
    return first_per_group(captures, PAGE_KEY, ["fetched_at DESC", "capture_id DESC"])


def filter_result_captures(captures: DataFrame) -> DataFrame:
    """Keep result page captures, dropping timeouts and landing pages (which duplicate the first page)."""
    return captures.filter("page_num >= 1 AND html IS NOT NULL")


def read_result_pages(
    captures: DataFrame, fields: Sequence[str] = CARD_FIELDS
) -> DataFrame:
    """Return each result page's latest successful capture, with its cards in the ``records`` array.

    Superseded captures are parsed too. They are rare, so this is much cheaper than shuffling HTML.
    """
    layout = {name: CARD_LAYOUT[name] for name in fields}
    return get_latest_captures(
        find_records(filter_result_captures(captures), CARD_SELECTOR, layout)
    )


def captured_cards(
    captures: DataFrame, fields: Sequence[str] = CARD_FIELDS
) -> DataFrame:
    """Explode ``read_result_pages`` into one row per card. Missing fields are '' and malformed fields are null."""
    return explode_records(read_result_pages(captures, fields), "card_pos")


def get_page_counts(captures: DataFrame) -> DataFrame:
    """Return ``total_pages`` for each run with a landing page: its last pagination label, or null if not numeric."""
    landing_pages = captures.filter("page_num = 0 AND html IS NOT NULL")
    links = get_latest_captures(
        find_records(landing_pages, PAGE_LINK_SELECTOR, {"label": Field(strip=False)})
    )
    digits = strip(expr("replace(try_element_at(records, -1).label, '.')"))
    total = regexp_substr(digits, lit(r"\A[0-9]{1,9}\z")).cast("int")
    return links.select(*RUN_KEY, total.alias("total_pages"))


def parse_card_fields(cards: DataFrame) -> DataFrame:
    """Parse ``address`` and ``city`` from ``location``, and ``date`` from ``day`` (null if unparseable)."""
    location = expr("coalesce(location, '')")
    return cards.withColumns(
        {
            "address": district(location),
            "city": city(location),
            "date": parse_publication_date("day"),
        }
    )


def normalize_raw_cards(raw_cards: DataFrame) -> DataFrame:
    """Fill null text fields with '' and parse the crawler's cards, keeping duplicate deliveries."""
    return parse_card_fields(raw_cards.fillna("", CARD_FIELDS))


def deduplicate_cards(cards: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of each card. This requires a shuffle, so prefer to apply any cutoff first."""
    return cards.dropDuplicates(list(CARD_KEY))


def get_unique_cards(raw_cards: DataFrame) -> DataFrame:
    """Deduplicate and parse the crawler's cards, filling null text fields with ''."""
    return normalize_raw_cards(deduplicate_cards(raw_cards))


def flag_invalid_cards(cards: DataFrame) -> DataFrame:
    """Add ``reject_reason`` (the first failed check) and ``rejects_first_load`` to parsed cards.

    An initial load does not use the date and keeps undated cards; incremental loads need it for the cutoff.
    """
    return cards.selectExpr(
        "*",
        """CASE WHEN location IS NULL THEN 'location_without_span'
                WHEN bedrooms IS NULL OR toilets IS NULL OR day IS NULL THEN 'missing_aria_label'
                WHEN date IS NULL THEN 'bad_date' END AS reject_reason""",
    ).selectExpr(
        "*", "coalesce(reject_reason <> 'bad_date', false) AS rejects_first_load"
    )


def with_page_block(df: DataFrame) -> DataFrame:
    """Add ``page_block``, the index of the block of pages that contains each row."""
    return df.selectExpr("*", f"page_num DIV {PAGES_PER_BLOCK} AS page_block")
