"""Tests for writing and reading CSV snapshots and reconciling them with the store."""

import random
from datetime import date

import pytest

from estateflow.plans.ingest.snapshots import (
    read_csv_snapshots,
    reconcile_snapshots,
    repair_failed_appends,
)
from estateflow.schemas import (
    CONTENT_COLUMNS,
    LISTING_COLUMNS,
    SNAPSHOT_RECORD_SCHEMA,
    TEXT_COLUMNS,
)
from estateflow.sources.files import read_files, write_files
from estateflow.sources.page_files import read_page_files, write_page_files
from estateflow.sources.snapshots import parse_snapshots, write_snapshots
from estateflow.sources.stores import FileStore
from estateflow.sources.versioned import VersionedTable
from estateflow.streaming.ingest import stream_snapshots_to_store
from tests import awkward, brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    select_fields,
    table_rows,
    write_tables,
)


def test_reads_snapshots_and_quarantines_malformed_records(spark, data_dir, tmp_path):
    expected = brute_force.parse_snapshot_records(
        table_rows(data_dir, "snapshot_files")
    )
    assert_same_rows(read_csv_snapshots(spark, data_dir, str(tmp_path)), expected)

    quarantine_df = (
        VersionedTable(spark, f"{tmp_path}/damaged_records")
        .read()
        .select("path", "reject_reason")
    )
    assert_same_rows(
        quarantine_df,
        [
            select_fields(row, "path", "reject_reason")
            for row in expected
            if row["reject_reason"]
        ],
    )


def test_parser_matches_reference_on_random_quotes_and_delimiters(spark):
    # The file contents are synthetic, and most are intentionally malformed.
    rng = random.Random(3)
    fragments = [
        "",
        "x",
        '"q"',
        '"a,b"',
        '"l\nf"',
        '"\\""',
        '"\\\\"',
        "\\",
        'i"',
        '""""',
        " ",
        "\r",
    ] * 6
    fragments += ['"', "\n", ","]
    files = [
        dict(
            path=f"a-b 2024-01-01/{index}.csv",
            content="\n".join(
                ",".join([*rng.choices(fragments, k=7), "", rng.choice(fragments)])
                for _ in range(4)
            ),
        )
        for index in range(500)
    ]
    parsed_df = parse_snapshots(create_df(spark, "snapshot_files", files)).drop(
        "record"
    )
    assert_same_rows(parsed_df, brute_force.parse_snapshot_records(files))


def test_snapshots_round_trip(spark, tmp_path):
    rng, run_date = random.Random(5), date(2024, 3, 1)
    rows = [
        dict(
            {
                column: "".join(rng.choices('"\\,\n ế#', k=rng.randrange(5)))
                for column in TEXT_COLUMNS
            },
            date=rng.choice([run_date, date(999, 1, 1), None]),
            id=str(index),
            feed="a_b",
            snapshot_name="a-b 2024-03-01",
            page_num=3 * index + 1,
            card_pos=0,
        )
        for index in range(300)
    ]
    runs_df = spark.createDataFrame(
        [("a_b", "a-b 2024-03-01"), ("c", "c 2024-03-01")], ["feed", "snapshot_name"]
    )
    root = tmp_path / "with space, ế and 100%"
    write_snapshots(spark.createDataFrame(rows), runs_df, str(root))

    expected = [select_fields(row, *LISTING_COLUMNS) for row in rows]
    assert_same_rows(
        parse_snapshots(read_files(spark, str(root), depth=1)).select(*LISTING_COLUMNS),
        expected,
    )
    spark_csv_df = spark.read.csv(
        f"{root}/a-b 2024-03-01",
        SNAPSHOT_RECORD_SCHEMA,
        header=True,
        multiLine=True,
        lineSep="\n",
    )
    assert_same_rows(spark_csv_df.fillna(""), expected)

    part_files = sorted((root / "a-b 2024-03-01").iterdir())
    ids = [
        fields[-1]
        for part in part_files
        for fields in list(brute_force.parse_csv(part.read_text("utf-8")))[1:]
    ]
    assert len(part_files) == 2 and ids == [row["id"] for row in rows]
    assert [part.read_text() for part in (root / "c 2024-03-01").iterdir()] == [
        awkward.CSV_HEADER + "\n"
    ]


def test_write_files_skips_existing_files_and_rejects_path_traversal(spark, tmp_path):
    (tmp_path / "a.txt").write_text("first")
    write_files(
        create_df(spark, "snapshot_files", [dict(path="a.txt", content="second")]),
        str(tmp_path),
    )
    assert (tmp_path / "a.txt").read_text() == "first"
    with pytest.raises(Exception, match="not a plain relative path"):
        write_files(
            create_df(spark, "snapshot_files", [dict(path="../a.txt", content="")]),
            str(tmp_path / "inner"),
        )


def test_page_files_round_trip_special_characters_in_feed_and_html(spark, tmp_path):
    pages = [
        dict(
            feed=feed,
            run_date=date(2024, 3, 1),
            page_num=page_num,
            html="\N{BYTE ORDER MARK}a\r\n\nế\n",
        )
        for page_num, feed in enumerate(["plain", "007", "a/b=c: d+%41", "Hà Nội", ""])
    ]
    write_page_files(create_df(spark, "page_snapshots", pages), str(tmp_path))
    (tmp_path / "notes.txt").write_text("not a page")
    assert_same_rows(read_page_files(spark, str(tmp_path)), pages)


def test_repair_appends_missing_records_idempotently(spark, data_dir, tmp_path):
    stored_ids = {row["id"] for row in table_rows(data_dir, "listings")}
    snapshot_by_id = brute_force.deduplicate_records_by_id(
        table_rows(data_dir, "snapshot_files")
    )
    expected = [
        row
        for listing_id, row in snapshot_by_id.items()
        if listing_id not in stored_ids
    ]
    assert expected
    assert_same_rows(repair_failed_appends(spark, data_dir, str(tmp_path)), expected)
    assert repair_failed_appends(spark, data_dir, str(tmp_path)).isEmpty()
    appended_df = (
        FileStore(spark, f"{tmp_path}/store").read().select("feed", *LISTING_COLUMNS)
    )
    assert_same_rows(
        appended_df, [select_fields(row, "feed", *LISTING_COLUMNS) for row in expected]
    )


def test_reconciliation_reports_missing_and_mismatched_records(spark, data_dir):
    files = table_rows(data_dir, "snapshot_files")
    snapshot_by_id = brute_force.deduplicate_records_by_id(files)
    stored_by_id = {row["id"]: row for row in table_rows(data_dir, "listings")}
    runs_with_snapshots = {
        brute_force.parse_snapshot_path(file["path"]) for file in files
    }

    def normalize_field(row, column):
        return (row[column] or "").strip(" ") if column in TEXT_COLUMNS else row[column]

    missing_ids = snapshot_by_id.keys() - stored_by_id.keys()
    expected = [
        dict(
            id=listing_id,
            feed=snapshot_by_id[listing_id]["feed"],
            finding="not_stored",
            differing="",
        )
        for listing_id in missing_ids
    ]
    for listing_id, row in stored_by_id.items():
        if listing_id not in snapshot_by_id:
            if (row["feed"], row["loaded_at"].date()) in runs_with_snapshots:
                expected.append(
                    dict(
                        id=listing_id,
                        feed=row["feed"],
                        finding="not_in_snapshot",
                        differing="",
                    )
                )
        elif mismatched_columns := [
            column
            for column in CONTENT_COLUMNS
            if normalize_field(row, column)
            != normalize_field(snapshot_by_id[listing_id], column)
        ]:
            expected.append(
                dict(
                    id=listing_id,
                    feed=row["feed"],
                    finding="differs",
                    differing=",".join(mismatched_columns),
                )
            )
    assert len({row["finding"] for row in expected}) == 3
    assert_same_rows(reconcile_snapshots(spark, data_dir), expected)


def test_snapshot_jobs_read_hidden_and_special_character_paths(spark, tmp_path):
    filenames = [
        "part.csv",
        "_copy.csv",
        ".old.csv",
        "copy 10:30.csv",
        "%41+[x]*.csv",
        "a._COPYING_",
        "..",
    ]
    paths = [
        *(f"s 2024-01-01/{name}" for name in filenames),
        "_s 2024-01-01/part.csv",
        "a=b 2024-01-01/part.csv",
    ]
    files = [
        dict(path=path, content=f"{awkward.CSV_HEADER}\n,,,,,,,,{index}")
        for index, path in enumerate(paths)
    ]
    data_dir = write_tables(
        tmp_path,
        snapshot_files=[*files, dict(files[0], path=f"{paths[0]}/below a file")],
    )
    assert_same_rows(
        read_csv_snapshots(spark, data_dir), brute_force.parse_snapshot_records(files)
    )
    for job in (stream_snapshots_to_store, repair_failed_appends, reconcile_snapshots):
        assert sorted(int(row.id) for row in job(spark, data_dir).collect()) == list(
            range(len(paths))
        )


def test_read_files_skips_partially_written_files(spark, tmp_path):
    (tmp_path / "whole").write_text("a")
    (tmp_path / f".{'0' * 32}.partial").write_text("b")
    assert read_files(spark, str(tmp_path), depth=0).collect() == [("whole", "a")]
