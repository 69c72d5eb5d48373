"""Tests for reloading runs that receive late-arriving pages."""

from datetime import date
from uuid import UUID

import pytest

from estateflow.plans.ingest import journal, loader, loads
from estateflow.plans.ingest.late_pages import reload_late_pages
from estateflow.plans.ingest.repairs import (
    reextract_stored_listings,
    release_quarantined_cards,
)
from estateflow.schemas import CARD_KEY, CONTENT_COLUMNS, LISTING_COLUMNS, RUN_KEY
from estateflow.sources import stores
from estateflow.sources.stores import FileStore
from tests import brute_force
from tests.awkward import FEEDS, HANOI, build_captures
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    create_journal,
    get_row_key,
    select_fields,
    records,
    stopping_at,
    table_rows,
    write_tables,
)


def tables(base_dir, *fetches, edit=str):
    """Write input tables in which 'flats' has an existing dated listing and 'houses' has none."""
    captures = [
        dict(row, html=row["html"] and edit(row["html"]))
        for row in build_captures(*fetches)
    ]
    history = [dict(id="old", feed="flats", date=date(2024, 1, 1))]
    return write_tables(
        base_dir, feeds=FEEDS, listings=history, page_snapshots=captures
    )


def read_verified_rows(spark, base_dir):
    """Return the stored rows after asserting that they match the snapshots."""
    rows = records(FileStore(spark, f"{base_dir}/store").read())
    assert_same_rows(
        brute_force.read_snapshot_listings(f"{base_dir}/snapshots"),
        [select_fields(row, *LISTING_COLUMNS) for row in rows],
    )
    return rows


def concat_sorted_titles(rows):
    return "".join(sorted(row["title"] for row in rows))


def reload(spark, base_dir, *fetches, **options):
    changes_df = reload_late_pages(
        spark, tables(base_dir, *fetches, **options), str(base_dir)
    )
    return dict(changes_df.select("title", "change").collect())


def test_reload_outputs_match_full_load(spark, data_dir, tmp_path):
    other_tables = {name: table_rows(data_dir, name) for name in ("feeds", "listings")}
    early_dir = write_tables(
        tmp_path,
        page_snapshots=brute_force.get_earliest_captures(data_dir),
        **other_tables,
    )
    run_dates = sorted(
        {row["run_date"] for row in table_rows(data_dir, "page_snapshots")}
    )

    def get_ids_by_card_key():
        origins_df = (
            create_journal(spark, tmp_path)
            .origins(run_dates)
            .filter("outcome = 'kept'")
        )
        return {get_row_key(row, CARD_KEY): row["id"] for row in records(origins_df)}

    loads.ingest_all_feeds(spark, early_dir, str(tmp_path))
    old_ids = get_ids_by_card_key()
    old_rows = read_verified_rows(spark, tmp_path)
    old_mtimes = get_file_mtimes(tmp_path / "snapshots")
    expected_changes = brute_force.diff_loads(early_dir, data_dir)
    assert {row["change"] for row in expected_changes} == {
        "added",
        "removed",
        "replaced",
    }
    assert_same_rows(
        reload_late_pages(spark, data_dir, str(tmp_path)), expected_changes
    )

    (appended, is_initial), new_ids = (
        brute_force.load_all_feeds(data_dir),
        get_ids_by_card_key(),
    )
    rows_by_id = {row["id"]: row for row in read_verified_rows(spark, tmp_path)}
    assert len({UUID(listing_id) for listing_id in rows_by_id}) == len(appended)
    for card in appended:
        assert select_fields(
            rows_by_id[new_ids[get_row_key(card, CARD_KEY)]], *CONTENT_COLUMNS
        ) == select_fields(card, *CONTENT_COLUMNS)
    assert all(
        new_ids[card_key] == old_ids[card_key]
        for card_key in new_ids.keys() & old_ids.keys()
    )
    expected_log = [
        dict(row, id=(old_ids | new_ids)[get_row_key(row, CARD_KEY)])
        for row in expected_changes
    ]
    assert_same_rows(create_journal(spark, tmp_path).reload_log.read(), expected_log)
    assert {row["id"] for row in old_rows if rows_by_id.get(row["id"]) != row} <= {
        row["id"] for row in expected_log
    }

    rewritten_dirs = {
        path.parent
        for path, _ in get_file_mtimes(tmp_path / "snapshots").items()
        - old_mtimes.items()
    }
    assert len(rewritten_dirs) == len(
        {get_row_key(row, RUN_KEY) for row in expected_changes}
    )
    reject_fields = {True: "rejects_first_load", False: "reject_reason"}
    cards = [
        card
        for card in brute_force.captured_cards(data_dir)
        if get_row_key(card, RUN_KEY) in is_initial
    ]
    quarantine_columns = [*CARD_KEY, "capture_id", "reject_reason"]
    rejected = [
        select_fields(card, *quarantine_columns)
        for card in cards
        if card[reject_fields[is_initial[get_row_key(card, RUN_KEY)]]]
    ]
    assert_same_rows(
        create_journal(spark, tmp_path).quarantine.read()[quarantine_columns], rejected
    )

    mtimes = get_file_mtimes(tmp_path)
    assert (
        reload_late_pages(spark, data_dir, str(tmp_path)).isEmpty()
        and get_file_mtimes(tmp_path) == mtimes
    )


def test_reload_drops_pages_after_late_stop_card_and_recovers_from_interruptions(
    spark, tmp_path, monkeypatch
):
    early_fetches = [
        ("flats", 9, 1, None),
        ("flats", 9, 2, ["a9"]),
        ("flats", 9, 601, ["b9"]),
        ("flats", 10, 1, ["z10"]),
    ]
    all_fetches = [
        *early_fetches,
        ("flats", 9, 1, ["c9", "d8"]),
        ("flats", 9, 2, ["e9"]),
    ]
    loads.ingest_all_feeds(spark, tables(tmp_path, *early_fetches), str(tmp_path))
    parsed_runs = set()
    original_parse = loader.captured_cards
    monkeypatch.setattr(
        loader,
        "captured_cards",
        lambda df: parsed_runs.update(df[RUN_KEY].collect()) or original_parse(df),
    )

    failure_points = [
        (journal, "claim", "abz"),
        (journal, "write_snapshots", "abz"),
        (stores, "move_first", "abz"),
    ]
    for module, step, expected_titles in [
        *failure_points,
        (stores, "move_files", "cez"),
        (journal, "mark", "cez"),
    ]:
        with stopping_at(module, step):
            reload(spark, tmp_path, *all_fetches)
        assert (
            concat_sorted_titles(FileStore(spark, f"{tmp_path}/store").read().collect())
            == expected_titles
        )
    assert reload(spark, tmp_path, *all_fetches) == dict(
        b="removed", c="added", e="replaced"
    )
    assert (
        concat_sorted_titles(read_verified_rows(spark, tmp_path)) == "cez"
        and create_journal(spark, tmp_path).reload_log.read().count() == 3
    )
    assert parsed_runs == {("flats", date(2024, 3, 9))}


def test_late_pages_and_runs_move_initial_load_to_earlier_run(spark, tmp_path):
    fetches = [("houses", 9, 1, None), ("houses", 10, 1, ["a10", "b1"])]
    loads.ingest_all_feeds(spark, tables(tmp_path, *fetches), str(tmp_path))
    fetches.append(("houses", 9, 1, ["c9", "d1"]))
    assert reload(spark, tmp_path, *fetches) == dict(b="removed", c="added", d="added")
    fetches.append(("houses", 8, 1, ["e1"]))
    assert reload(spark, tmp_path, *fetches) == dict(d="removed", e="added")

    loads.ingest_all_feeds(
        spark,
        tables(tmp_path, *fetches, ("houses", 11, 1, ["f11", "g1"])),
        str(tmp_path),
    )
    assert concat_sorted_titles(read_verified_rows(spark, tmp_path)) == "acef"


def test_repairs_are_preserved_until_their_page_is_refetched(spark, tmp_path):
    def change_price_class(html):
        return html.replace("re__card-config-price ", "big re__card-config-price ")

    base_card = dict(location=HANOI, day="9/3/2024")
    fetches = [
        (
            "flats",
            9,
            1,
            [
                dict(base_card, title="a", price="1 tỷ"),
                dict(base_card, title="b", toilets=None),
            ],
        )
    ]
    release_quarantined_cards(
        spark, tables(tmp_path, *fetches, edit=change_price_class), str(tmp_path)
    )
    reextract_stored_listings(spark, str(tmp_path), str(tmp_path))

    fetches.append(("flats", 9, 2, ["c9"]))
    assert reload(spark, tmp_path, *fetches, edit=change_price_class) == dict(c="added")
    assert {
        row["title"]: row["price"] for row in read_verified_rows(spark, tmp_path)
    } == dict(a="1 tỷ", b="", c="")
    fetches.append(("flats", 9, 1, ["d9"]))
    assert reload(spark, tmp_path, *fetches, edit=change_price_class) == dict(
        b="removed", d="replaced"
    )
    assert (
        concat_sorted_titles(read_verified_rows(spark, tmp_path)) == "cd"
        and create_journal(spark, tmp_path).quarantine.read().isEmpty()
    )


def test_reload_raises_when_previously_loaded_captures_are_missing(spark, tmp_path):
    early_capture, late_capture = build_captures(
        ("flats", 9, 1, ["a9"]), ("flats", 9, 2, ["b9"])
    )
    loads.ingest_all_feeds(
        spark,
        write_tables(tmp_path, feeds=FEEDS, page_snapshots=[early_capture]),
        str(tmp_path),
    )
    with pytest.raises(
        ValueError, match="flats on 2024-03-09 lacks its loaded capture 0"
    ):
        reload_late_pages(
            spark,
            write_tables(tmp_path, feeds=FEEDS, page_snapshots=[late_capture]),
            str(tmp_path),
        )
    assert concat_sorted_titles(read_verified_rows(spark, tmp_path)) == "a"
