"""Tests for selectors, page extraction jobs and the crawl reports built on them.

The HTML in this file is synthetic, and much of it is intentionally malformed.
"""

import re
import sys
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from estateflow.catalog import all_jobs
from estateflow.operators.cards import CARD_SELECTOR, CARD_LAYOUT
from estateflow.operators.markup import Field, RecordReader, Selector
from estateflow.plans.crawl.selectors import recover_fields
from estateflow.plans.ingest.pages import LIST_ITEM, LIST_ITEM_FIELDS
from estateflow.schemas import CARD_FIELDS, CARD_KEY, PAGE_KEY, RUN_KEY
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    group_rows,
    get_row_key,
    select_fields,
    records,
    table_rows,
)

JOBS = all_jobs()
TITLE = "pr-title js__card-title"
PRICE = "re__card-config-price js__card-config-item"
TOILET_CSS_CLASS = "re__card-config-toilet js__card-config-item"


@pytest.mark.parametrize(
    ("inside", "field", "expected"),
    [
        ("", "title", ""),
        (f'<span class="{TITLE}"> A &amp; B&nbsp;</span>', "title", "A & B"),
        (f"<SPAN CLASS=' {TITLE}  '>any case</SPAN>", "title", "any case"),
        ('<span class="js__card-title pr-title">reordered</span>', "title", ""),
        (f'<span class="{TITLE} extra">third class</span>', "title", ""),
        (f'<div class="{TITLE}">other tag</div>', "title", ""),
        (
            f'<b class="{PRICE}">5 <b>tỷ</b></b><s class="{PRICE}">second</s>',
            "price",
            "5tỷ",
        ),
        (
            f'<b class="{PRICE}">5<!-- 6 --><script>a < 7</script><style>8</style></b>',
            "price",
            "5",
        ),
        (f'</div><b class="{PRICE}">outside</b>', "price", ""),
        (f'<b class="{PRICE}">never closed', "price", "never closed"),
        (f'<img class="{PRICE}">beside', "price", ""),
        (
            f'<i title="a > b" class="{TOILET_CSS_CLASS}" aria-label=" 2 WC "></i>',
            "toilets",
            " 2 WC ",
        ),
        (f'<i class="{TOILET_CSS_CLASS}">2 WC</i>', "toilets", None),
        (
            '<div class="re__card-location">no span</div><span>after</span>',
            "location",
            None,
        ),
    ],
)
def test_field_extraction_rules(inside, field, expected):
    reader = RecordReader(CARD_SELECTOR, [CARD_LAYOUT[field]])
    assert reader(
        f'<div class="x re__card-info">{inside}</div><p class="re__card-info-content">'
    ) == [(expected,)]


def test_ignores_truncated_tag():
    assert RecordReader(Selector("li"), [Field()])('<li>whole<li class="cu') == [
        ("whole",)
    ]


def test_parses_entire_page_with_unclosed_and_unmatched_tags():
    html = "<li>" + "<div>" * 200_000 + "</p>" * 200_000 + "<p><b>last</p>"
    assert RecordReader(Selector("li"), [Field(), Field((Selector("p"),))])(html) == [
        ("last", "last")
    ]


def test_python_calls_per_card_are_bounded():
    reader = RecordReader(CARD_SELECTOR, list(CARD_LAYOUT.values()))
    event_counts = Counter()
    page = awkward.render_page_html([dict.fromkeys(CARD_FIELDS, "x")] * 100)
    assert reader(page) == [("x",) * len(CARD_FIELDS)] * 100
    sys.setprofile(lambda frame, event, arg: event_counts.update([event]))
    try:
        reader(page)
    finally:
        sys.setprofile(None)
    assert event_counts["call"] < 2 * 100 * len(CARD_FIELDS)


FRAGMENTS = [
    *"<div> </div> <p> </p> <b> </B> <br> </br> <b/> <a> </a> text &amp; &#7871; &nbsp; >".split(),
    '<div class="r">',
    "<P CLASS='x r'>",
    '<b class="f g">',
    "<b class='g f'>",
    "<a href=/x/>",
    '<a title="<b>" href=" &lt; ">',
    '<img class="r">',
    "<!-- <div class='r'> -->",
    "<script>'</div>'</script>",
    " a < b ",
    "\n",
]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
@settings(max_examples=1500, deadline=None, database=None)
def test_reader_matches_reference_tree_parser(fragments):
    html = "".join(fragments)
    record_selector = Selector(classes="r")
    fields = {
        "text": Field(),
        "raw": Field(strip=False),
        "inner": Field((Selector("b", "f g"), Selector("a"))),
        "link": Field((Selector("a"),), "href"),
    }
    expected = [
        tuple(row.values())
        for row in brute_force.extract_records(html, record_selector, fields)
    ]
    assert RecordReader(record_selector, list(fields.values()))(html) == expected


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("extract_cards", CARD_FIELDS),
        ("explode_cards", []),
        ("extract_text_fields", ["title", "price", "area", "price_per_m2"]),
        ("extract_location", ["location"]),
        ("extract_attr_fields", ["bedrooms", "toilets", "day"]),
        ("flag_malformed_cards", ["reject_reason", "rejects_first_load"]),
    ],
)
def test_extraction_jobs_return_one_row_per_card(spark, data_dir, name, columns):
    expected = [
        select_fields(card, *CARD_KEY, *columns)
        for card in brute_force.captured_cards(data_dir)
    ]
    assert_same_rows(JOBS[name](spark, data_dir), expected)


def test_quarantines_malformed_cards(spark, data_dir):
    columns = (
        *CARD_KEY,
        "capture_id",
        "reject_reason",
        "rejects_first_load",
        "title",
        "day",
    )
    expected = [
        select_fields(card, *columns)
        for card in brute_force.captured_cards(data_dir)
        if card["reject_reason"]
    ]
    assert len({card["reject_reason"] for card in expected}) == 3
    assert_same_rows(JOBS["quarantine_cards"](spark, data_dir), expected)


def test_extracts_list_items_from_another_site(spark, data_dir):
    expected = [
        dict(item, page_id=page["page_id"], record_pos=pos)
        for page in table_rows(data_dir, "pages")
        for pos, item in enumerate(
            brute_force.extract_records(page["html"] or "", LIST_ITEM, LIST_ITEM_FIELDS)
        )
    ]
    assert_same_rows(JOBS["extract_page_records"](spark, data_dir), expected)


def get_url_templates(data_dir):
    return {row["feed"]: row["url_template"] for row in table_rows(data_dir, "feeds")}


def frontier(data_dir):
    for (feed, run_date), total_pages in brute_force.get_page_totals(data_dir).items():
        if template := get_url_templates(data_dir).get(feed):
            for page_num in range(1, (total_pages or 0) + 1):
                url = (
                    template.replace("{}", str(page_num))
                    if page_num > 1
                    else template.partition("/p{}")[0]
                )
                yield dict(
                    feed=feed,
                    run_date=run_date,
                    page_num=page_num,
                    lane=(page_num - 1) % 2,
                    url=url,
                )


def test_page_totals(spark, data_dir):
    totals = brute_force.get_page_totals(data_dir)
    expected_totals = [
        dict(feed=feed, run_date=day, total_pages=total)
        for (feed, day), total in totals.items()
    ]
    assert_same_rows(JOBS["total_pages"](spark, data_dir), expected_totals)

    urls = {
        feed: template.replace("/p{}", "")
        for feed, template in get_url_templates(data_dir).items()
    }
    expected_runs = [
        dict(
            feed=feed,
            run_date=day,
            landing_url=urls.get(feed),
            total_pages=totals.get((feed, day)),
        )
        for feed, day in group_rows(table_rows(data_dir, "page_snapshots"), *RUN_KEY)
    ]
    assert_same_rows(JOBS["landing_page_totals"](spark, data_dir), expected_runs)


def test_page_frontier(spark, data_dir, monkeypatch):
    monkeypatch.setattr("estateflow.plans.crawl.frontier.PAGES_PER_RANGE", 7)
    assert_same_rows(JOBS["page_frontier"](spark, data_dir), frontier(data_dir))


def test_pending_pages(spark, data_dir):
    appended, is_initial = brute_force.load_all_feeds(data_dir)
    lane_key = (*RUN_KEY, "lane")
    cursors = {get_row_key(card, lane_key): card["page_num"] for card in appended}
    stopped_lanes = {
        get_row_key(card, lane_key)
        for card in brute_force.captured_cards(data_dir)
        if card["is_stop"]
    }
    finished_lanes = {key for key in stopped_lanes if not is_initial.get(key[:2])}
    pages = [
        dict(page, cursor_page=cursors.get(get_row_key(page, lane_key), 0))
        for page in frontier(data_dir)
    ]
    expected = [
        page
        for page in pages
        if page["page_num"] > page["cursor_page"]
        and get_row_key(page, lane_key) not in finished_lanes
    ]
    assert_same_rows(JOBS["pending_pages"](spark, data_dir), expected)


def test_crawl_coverage(spark, data_dir):
    cards_per_page = Counter(
        get_row_key(card, PAGE_KEY) for card in brute_force.captured_cards(data_dir)
    )
    totals = brute_force.get_page_totals(data_dir)
    expected = []
    for run_key, captures in group_rows(
        table_rows(data_dir, "page_snapshots"), *RUN_KEY
    ).items():
        fetches = {
            row["capture_id"]: row for row in captures if row["page_num"] >= 1
        }.values()
        counts = [
            cards_per_page[page]
            for page in {
                get_row_key(row, PAGE_KEY) for row in fetches if row["html"] is not None
            }
        ]
        expected.append(
            dict(
                zip(RUN_KEY, run_key),
                fetches=len(fetches),
                timeouts=sum(row["html"] is None for row in fetches),
                pages_read=len(counts),
                empty_pages=counts.count(0),
                cards=sum(counts),
                total_pages=totals.get(run_key),
                coverage=len(counts) / totals[run_key] if totals.get(run_key) else None,
            )
        )
    assert_same_rows(JOBS["crawl_coverage"](spark, data_dir), expected)


def test_field_fill_rate_drift(spark, data_dir):
    expected, latest_stats = [], {}
    for (feed, run_date), cards in group_rows(
        brute_force.captured_cards(data_dir), *RUN_KEY
    ).items():
        for field in CARD_FIELDS:
            filled = sum(bool(card[field]) for card in cards)
            previous = latest_stats.get((feed, field))
            latest_stats[feed, field] = dict(
                feed=feed,
                run_date=run_date,
                field=field,
                cards=len(cards),
                filled=filled,
                fill_rate=filled / len(cards),
                previous_rate=previous and previous["fill_rate"],
                drifted=bool(previous)
                and 2 * filled * previous["cards"] < previous["filled"] * len(cards),
            )
            expected.append(latest_stats[feed, field])
    assert_same_rows(JOBS["field_fill_drift"](spark, data_dir), expected)


def build_valid_cards():
    return [
        dict(
            title=f"Bán nhà số {n}, gần chợ, sổ riêng, hẻm xe hơi",
            location="Oanh Dược, Hà Nội",
            price=f"{n},5 tỷ",
            area=f"{40 + n} m²",
            bedrooms=f"{n % 4 + 1} Phòng ngủ",
            toilets=f"{n % 3 + 1} WC",
            day="08/03/2024",
        )
        for n in range(12)
    ]


def test_recovers_fields_with_changed_selectors_and_skips_removed_fields(spark):
    cards = build_valid_cards()
    redesigned = (
        awkward.render_page_html([dict(card, price="") for card in cards])
        .replace("re__card-config-area js__card-config-item", "size")
        .replace("re__card-config-toilet", "bathrooms")
        .replace("re__card-location", "where")
        .replace("pr-title", "headline")
    )
    captures = [
        dict(
            capture_id=day, feed="f", run_date=date(2024, 3, day), page_num=1, html=html
        )
        for day, html in [
            (1, awkward.render_page_html(cards)),
            (2, redesigned),
            (3, redesigned),
        ]
    ]
    recovered = records(recover_fields(create_df(spark, "page_snapshots", captures)))

    selectors = {
        "area": "span.size",
        "toilets": "span.bathrooms.js__card-config-item@aria-label",
        "location": "div.where span",
        "title": "span.headline.js__card-title",
    }
    expected = [
        dict(
            run_date=date(2024, 3, day),
            card_pos=pos,
            field=field,
            selector=selector,
            value=card[field],
        )
        for day in (2, 3)
        for pos, card in enumerate(cards)
        for field, selector in selectors.items()
    ]
    assert_same_rows([select_fields(row, *expected[0]) for row in recovered], expected)


def test_recovers_new_feed_when_card_selector_also_changes(spark):
    cards = build_valid_cards()
    page = awkward.render_page_html(cards)
    redesigned = re.sub("re__card-info(-content)?", "ad", page)
    redesigned = redesigned.replace("re__card-config-area js__card-config-item", "size")
    captures = [
        dict(
            capture_id=1, feed="old", run_date=date(2024, 3, 1), page_num=1, html=page
        ),
        dict(
            capture_id=2,
            feed="new",
            run_date=date(2024, 3, 2),
            page_num=1,
            html=f'<p class="all">{redesigned}',
        ),
    ]
    recovered_df = recover_fields(create_df(spark, "page_snapshots", captures))
    expected = [
        dict(
            feed="new",
            card_pos=pos,
            field=field,
            selector="span.size" if field == "area" else ".ad",
            value=value,
        )
        for pos, card in enumerate(cards)
        for field, value in card.items()
    ]
    assert_same_rows(recovered_df.select(*expected[0]), expected)


def test_recovers_all_sample_areas_after_selector_change(spark, sample_dir):
    recovered = records(JOBS["relearn_card_selectors"](spark, sample_dir))
    ((field, selector),) = {
        get_row_key(row, ["field", "selector"]) for row in recovered
    }
    tag, *classes = selector.split(".")
    new_layout = {"value": Field((Selector(tag, " ".join(classes)),))}
    expected = [
        dict(select_fields(page, *PAGE_KEY), card_pos=pos, **card)
        for page in brute_force.get_latest_captures(sample_dir)
        for pos, card in enumerate(
            brute_force.extract_records(page["html"], brute_force.CARD, new_layout)
        )
        if card["value"] and page["page_num"]
    ]
    assert field == "area" and sum(
        row["value"].endswith("m²") for row in expected
    ) > 0.9 * len(expected)
    assert_same_rows(
        [select_fields(row, *CARD_KEY, "value") for row in recovered], expected
    )


def test_decodes_numeric_entities_of_any_length():
    # Synthetic test page.
    page = f'<li title="&#{"9" * 5000};">&#{"9" * 5000};&#{"0" * 5000}65;&#{"0" * 5000};</li>'
    reader = RecordReader(Selector("li"), [Field(), Field((), "title")])
    assert reader(page) == [("\ufffdA\ufffd", "\ufffd")]
