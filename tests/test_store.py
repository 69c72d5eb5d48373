"""Tests for result tables and the jobs that maintain them."""

from datetime import date

import pytest
from pyspark.sql.types import StructType
from estateflow.plans.ingest.card_order import sort_newest_first
from estateflow.plans.ingest.loads import ingest_all_feeds, load_card_batches
from estateflow.plans.store.upkeep import (
    dedupe_listing_store,
    deduplicate_by_content,
    export_listing_store,
    merge_legacy,
    migrate_legacy_store,
)
from estateflow.plans.store.warehouse import build_price_warehouse, build_warehouse
from estateflow.sources import versioned
from estateflow.sources.tables import read_table, read_tables
from estateflow.sources.versioned import VersionedTable
from tests.support import assert_same_rows, records, table_rows


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path), StructType.fromDDL("key string, value int"), ["key"]
    )


def create_table_df(table, **values):
    return table.spark.createDataFrame(list(values.items()), table.schema)


@pytest.mark.parametrize("fold_every", [2, 16])
def test_versioned_writes_are_idempotent_and_support_time_travel(
    table, monkeypatch, fold_every
):
    monkeypatch.setattr(versioned, "FOLD_EVERY", fold_every)
    table.merge(0, create_table_df(table, a=1, b=1))
    table.upsert(1, create_table_df(table, b=2, c=2))
    table.upsert(1, create_table_df(table, b=99))
    table.merge(
        4, create_table_df(table, d=3, e=3), removed=create_table_df(table, a=0, z=0)
    )
    table.upsert(5, create_table_df(table, c=4, d=4))
    table.merge(6, create_table_df(table, a=5))
    table.merge(7, create_table_df(table), removed=create_table_df(table, e=0))

    states = [
        sorted(table.read(before_version).collect())
        for before_version in (0, 1, 4, 5, 7, None)
    ]
    assert [" ".join(f"{key}{value}" for key, value in state) for state in states] == [
        "",
        "a1 b1",
        "a1 b2 c2",
        "b2 c2 d3 e3",
        "a5 b2 c4 d4 e3",
        "a5 b2 c4 d4",
    ]


def test_uncommitted_write_is_not_visible(table, monkeypatch):
    table.replace(create_table_df(table, a=1))
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "mark", lambda *_: None)
        table.replace(create_table_df(table, a=2))
    assert table.read().collect() == [("a", 1)] and table.next_version() == 1


def test_warehouse_is_fully_replaced_only_when_validation_passes(
    spark, awkward_dir, tmp_path
):
    (tmp_path / "warehouse" / "earlier").mkdir(parents=True)
    build_price_warehouse(spark, awkward_dir, str(tmp_path))
    listings_df, feeds_df, districts_df = read_tables(
        spark, awkward_dir, "listings", "feeds", "districts"
    )
    with pytest.raises(ValueError, match="districts does not have exactly one row"):
        build_warehouse(
            listings_df, feeds_df, districts_df.union(districts_df), str(tmp_path)
        )

    tables = {
        path.name: spark.read.parquet(str(path))
        for path in (tmp_path / "warehouse").iterdir()
    }
    assert tables.keys() == {"facts", "rejects", "feeds", "districts", "calendar"}
    assert_same_rows(
        tables["rejects"].drop("status"),
        listings_df.join(tables["facts"], "id", "left_anti"),
    )
    assert len(list(tmp_path.glob("_replaced/*/earlier"))) == 1


def test_deduplication_preserves_retained_rows_and_is_idempotent(spark, awkward_dir):
    deduplicated_df = deduplicate_by_content(
        read_table(spark, awkward_dir, "listings")
    ).drop("copies")
    originals_by_id = {row["id"]: row for row in table_rows(awkward_dir, "listings")}
    assert all(row == originals_by_id[row["id"]] for row in records(deduplicated_df))
    assert_same_rows(
        deduplicate_by_content(deduplicated_df).drop("copies"), deduplicated_df
    )


def test_legacy_migration_is_idempotent(spark, awkward_dir):
    listings_df, legacy_df = read_tables(
        spark, awkward_dir, "listings", "legacy_listings"
    )
    merged_df = merge_legacy(listings_df, legacy_df)
    assert (
        listings_df.count()
        < merged_df.count()
        == merge_legacy(merged_df, legacy_df).count()
    )


@pytest.mark.parametrize(
    ("job", "order"),
    [
        (sort_newest_first, lambda row: (row.feed, row.position)),
    ],
)
def test_sort_jobs_return_rows_in_order(spark, sample_dir, job, order):
    sort_keys = [order(row) for row in job(spark, sample_dir).collect()]
    assert sort_keys == sorted(sort_keys)
