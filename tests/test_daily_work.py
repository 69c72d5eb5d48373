"""Tests for the scheduled load, its ledger and the post-load repair jobs."""

from collections import Counter
from datetime import date, datetime

import pytest

from estateflow.operators.markup import Field, Selector
from estateflow.plans.ingest import daily
from estateflow.plans.ingest.journal import Journal
from estateflow.plans.ingest.repairs import (
    reextract_stored_listings,
    release_quarantined_cards,
)
from estateflow.schemas import CARD_KEY, PAGE_KEY, RUN_KEY
from estateflow.sources import stores
from estateflow.sources.stores import FileStore
from tests import awkward, brute_force
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    group_rows,
    create_journal,
    get_row_key,
    select_fields,
    records,
    crash_after_partial_write,
    stopping_at,
    table_rows,
    write_tables,
)


def expected_ledger(data_dir):
    appended, _ = brute_force.load_all_feeds(data_dir)
    runs = group_rows(table_rows(data_dir, "page_snapshots"), *RUN_KEY)
    cards_by_run = group_rows(brute_force.captured_cards(data_dir), *RUN_KEY)
    appended_by_run = group_rows(appended, *RUN_KEY)
    stored_by_feed = group_rows(table_rows(data_dir, "listings"), "feed")
    for feed in (row["feed"] for row in table_rows(data_dir, "feeds")):
        dates = [row["date"] for row in stored_by_feed.get((feed,), [])]
        for day in sorted({day for _, day in runs}):
            is_initial, cards, new_cards = (
                not any(dates),
                cards_by_run.get((feed, day), []),
                appended_by_run.get((feed, day), []),
            )
            quarantined = sum(
                bool(card["rejects_first_load" if is_initial else "reject_reason"])
                for card in cards
            )
            dates += [card["date"] for card in new_cards]
            yield dict(
                feed=feed,
                run_date=day,
                mode=(
                    "no_run"
                    if (feed, day) not in runs
                    else "first" if is_initial else "later"
                ),
                cards=len(cards),
                quarantined=quarantined,
                cut_off=len(cards) - quarantined - len(new_cards),
                appended=len(new_cards),
                stored_rows=len(dates),
                max_date=max(filter(None, dates), default=None),
            )


def test_ledger_accounts_for_every_card_and_rerun_skips_loaded_days(
    spark, sample_dir, tmp_path
):
    assert_same_rows(
        daily.load_captured_days(spark, sample_dir, str(tmp_path)),
        expected_ledger(sample_dir),
    )
    files = set(tmp_path.rglob("*"))
    daily.load_captured_days(spark, sample_dir, str(tmp_path))
    assert set(tmp_path.rglob("*")) == files


def test_resumes_after_crash_between_load_and_ledger_write(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        crash_after_partial_write(patch, daily, "with_totals", 0, "true")
        daily.load_captured_days(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        daily.load_captured_days(spark, awkward_dir, str(tmp_path)),
        expected_ledger(awkward_dir),
    )


def write_page_per_load_mode(directory, html):
    """Write input tables that use the page for an incremental load of 'flats' and an initial load of 'houses'."""
    page = dict(
        run_date=date(2024, 3, 10),
        page_num=1,
        fetched_at=datetime(2024, 3, 10),
        html=html,
    )
    captures = [
        dict(page, capture_id=i, feed=feed)
        for i, feed in enumerate(["flats", "houses"])
    ]
    history = [dict(id="old", feed="flats", date=date(2024, 1, 1))]
    return write_tables(
        directory, feeds=awkward.FEEDS, listings=history, page_snapshots=captures * 2
    )


def test_repaired_cards_are_stored_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    defaults = dict(location=f"A, {awkward.HANOI}", day="10/03/2024")
    overrides = {
        0: dict(day="Hôm qua"),
        1: dict(location=None),
        2: dict(day=None),
        3: dict(toilets=None),
        4: dict(day="?"),
        5: dict(day="09/03/2024"),
        6: dict(bedrooms=None),
    }
    html = awkward.render_page_html(
        [{**defaults, "title": str(pos), **fields} for pos, fields in overrides.items()]
    )
    data_dir = write_page_per_load_mode(
        tmp_path, html.replace("location'></div>", "location'> B, <b>C</b></div>")
    )
    output_dir = f"{tmp_path}/output"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        original_release = Journal._release

        def release_with_partial_write(*args):
            crash_after_partial_write(patch, FileStore, "append", 1, "card_pos < 3")
            original_release(*args)

        patch.setattr(Journal, "_release", release_with_partial_write)
        release_quarantined_cards(spark, data_dir, output_dir)

    expected = [
        ("flats", 0, "cut_off", "A", 9),
        ("flats", 1, "released", "B", 10),
        ("flats", 2, "released", "A", 10),
        ("flats", 3, "released", "A", 10),
        ("flats", 4, "held", "A", None),
        ("flats", 6, "cut_off", "A", 10),
        ("houses", 1, "released", "B", 10),
        ("houses", 2, "released", "A", 10),
        ("houses", 3, "released", "A", 10),
        ("houses", 6, "released", "A", 10),
    ]
    result_df = release_quarantined_cards(spark, data_dir, output_dir)
    assert (
        sorted(
            result_df.selectExpr(
                "feed", "card_pos", "status", "address", "day(date)"
            ).collect()
        )
        == expected
    )
    stored = Counter(
        FileStore(spark, f"{output_dir}/store").read().select("feed", "title").collect()
    )
    assert stored == Counter(
        [
            *(("flats", title) for title in "123"),
            *(("houses", title) for title in "0123456"),
        ]
    )


def test_every_quarantined_sample_card_gets_a_status(spark, sample_dir, tmp_path):
    appended, is_initial = brute_force.load_all_feeds(sample_dir)
    loaded = [
        card
        for card in brute_force.captured_cards(sample_dir)
        if get_row_key(card, RUN_KEY) in is_initial
    ]
    reject_columns = {True: "rejects_first_load", False: "reject_reason"}
    rejected = [
        card
        for card in loaded
        if card[reject_columns[is_initial[get_row_key(card, RUN_KEY)]]]
    ]
    result_df = release_quarantined_cards(spark, sample_dir, str(tmp_path))
    assert_same_rows(
        result_df.select(*CARD_KEY),
        [select_fields(card, *CARD_KEY) for card in rejected],
    )
    released = result_df.filter("status = 'released'").count()
    assert (
        FileStore(spark, f"{tmp_path}/store").read().select("id").distinct().count()
        == len(appended) + released
    )


def test_reextraction_backfills_missing_sample_values(spark, sample_dir):
    layout = {
        name: Field(
            (Selector(None, field.path[0].classes, among_others=True),), field.attribute
        )
        for name, field in brute_force.CARD_LAYOUT.items()
        if name not in ("location", "day")
    }
    cards_by_page = {
        get_row_key(page, PAGE_KEY): brute_force.extract_records(
            page["html"], brute_force.CARD, layout
        )
        for page in brute_force.get_latest_captures(sample_dir)
    }
    expected = [
        dict(select_fields(card, *CARD_KEY), field=name, new_value=value)
        for card in brute_force.load_all_feeds(sample_dir)[0]
        for name, value in cards_by_page[get_row_key(card, PAGE_KEY)][
            card["card_pos"]
        ].items()
        if value and card[name] == ""
    ]
    assert expected
    assert_same_rows(reextract_stored_listings(spark, sample_dir), expected)


def test_interrupted_update_resumes_and_preserves_ids(spark, tmp_path):
    cards = [
        dict(title="a", price="1 tỷ", day="10/03/2024"),
        dict(title="b", day="10/03/2024"),
    ]
    html = awkward.render_page_html(cards).replace(
        "re__card-config-price ", "big re__card-config-price "
    )
    data_dir = write_page_per_load_mode(tmp_path, html)
    output_dir = f"{tmp_path}/with space and 100%"
    store = FileStore(spark, f"{output_dir}/store")
    with stopping_at(
        stores, "move_first", lambda spark, source, target: "batch=update" in target
    ):
        reextract_stored_listings(spark, data_dir, output_dir)
    before = records(store.read())
    assert [row["price"] for row in before] == [""] * 4

    assert [
        reextract_stored_listings(spark, data_dir, output_dir).count() for _ in range(2)
    ] == [2, 0]
    assert_same_rows(
        store.read(),
        [dict(row, price="1 tỷ" if row["title"] == "a" else "") for row in before],
    )
    change_log_df = (
        create_journal(spark, output_dir).change_log.read().select("id", "field")
    )
    assert_same_rows(
        change_log_df,
        [dict(id=row["id"], field="price") for row in before if row["title"] == "a"],
    )
