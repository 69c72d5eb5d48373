"""Tests for FileStore: atomic batch writes, schema evolution and partition pruning."""

import shutil
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from estateflow.operators.listings import merge_latest_dates
from estateflow.sources import stores
from estateflow.sources.periods import Period
from estateflow.sources.stores import FileStore
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    corrupt_files,
    crash_after_partial_write,
    stopping_at,
)

DATES = {
    "a": date(2023, 1, 31),
    "b": date(2023, 3, 1),
    "c": date(2023, 12, 31),
    "d": date(2024, 2, 1),
    "e": date(2024, 2, 29),
    "f": None,
}


def listings(spark, ids, feed="f", **values):
    rows = [
        dict(
            id=key,
            feed=feed,
            date=DATES.get(key),
            loaded_at=datetime(2024, 3, 1),
            **values,
        )
        for key in ids
    ]
    return create_df(spark, "listings", rows).selectExpr("*", "feed AS table_name")


def collect_ids(df):
    return "".join(sorted(row.id for row in df.collect()))


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = FileStore(spark, f"{tmp_path}/store, 100% full")
    seeded_store.append(listings(spark, "abcdef", title="old"), "first")
    return seeded_store


def test_batch_append_is_atomic(spark, store):
    df = listings(spark, "wxyz").repartition(4)
    failing_df = df.selectExpr(
        "* EXCEPT (title)",
        "if(id = 'z', raise_error('made-up failure'), title) AS title",
    )
    with pytest.raises(SparkRuntimeException):
        store.append(failing_df, "second")
    with stopping_at(stores, "move_first"):
        store.append(df, "second")
    assert (
        collect_ids(store.read())
        == collect_ids(spark.read.parquet(store.path))
        == "abcdef"
    )

    for _ in range(2):
        store.append(df, "second")
    assert (
        collect_ids(store.read())
        == collect_ids(spark.read.parquet(store.path))
        == "abcdefwxyz"
    )


def test_accepts_any_batch_name_and_skips_empty_batches(spark, store):
    for ids, batch_name in [
        ("x", "../up"),
        ("x", "../up"),
        ("y", "update_1"),
        ("", "nothing"),
    ]:
        store.append(listings(spark, ids), batch_name)
    assert collect_ids(store.read()) == "abcdefxy" and len(store.contents()) == 3


def test_resumed_append_completes_interrupted_rename(spark, store, tmp_path):
    shutil.move(f"{store.path}/batch=first/month=2024-02", tmp_path / "not renamed")
    store.append(listings(spark, "abcdef"), "first", resumed=True)
    assert collect_ids(store.read()) == "abcdef"


def test_append_preserves_columns_of_externally_written_files(spark, tmp_path):
    listings(spark, "a").drop("table_name").write.parquet(str(tmp_path), "append")
    listings(spark, "b").selectExpr(
        "* EXCEPT (table_name)", "'me' AS author"
    ).write.parquet(str(tmp_path), "append")
    store = FileStore(
        spark, str(tmp_path), history=listings(spark, "c").drop("table_name")
    )
    store.append(listings(spark, "d"))
    assert dict(store.read().select("id", "author").collect()) == dict(
        a=None, b="me", c=None, d=None
    )
    assert collect_ids(store.read_table("f", Period(last_month=2))) == "ad"
    assert store.latest_dates().collect() == [("f", 4, DATES["d"])]


def test_rejects_reserved_partition_column_names(spark, store):
    with pytest.raises(ValueError, match="'month'"):
        store.write(listings(spark, "x").selectExpr("*", "1 AS Month"))


def test_new_batches_reuse_existing_partition_layout(spark, tmp_path):
    FileStore(spark, str(tmp_path), folder_per_table=True).append(listings(spark, "a"))
    FileStore(spark, str(tmp_path)).append(listings(spark, "b"))
    assert collect_ids(FileStore(spark, str(tmp_path)).read_table("f")) == "ab"


def test_period_read_prunes_partitions_and_handles_partial_months(store, tmp_path):
    corrupt_files(
        [
            *tmp_path.rglob("month=2023-0*/part-*"),
            *tmp_path.rglob("month=undated/part-*"),
        ]
    )
    assert (
        collect_ids(store.read(Period(date(2023, 12, 31), date(2024, 2, 28)))) == "cd"
    )


def test_stats_reflect_update_without_rescanning_history(spark, tmp_path):
    listings(spark, "ab").write.parquet(str(tmp_path), "append")
    store = FileStore(spark, str(tmp_path))
    store.append(listings(spark, "de"))
    previous_stats_df = spark.createDataFrame(store.tallies().toArrow())
    previous_contents = store.contents()
    corrupt_files(tmp_path.glob("part-*"))
    store.exchange(listings(spark, "e"), listings(spark, ""), "fix")
    assert merge_latest_dates(
        store.tallies(previous_stats_df, previous_contents)
    ).collect() == [("f", 3, DATES["d"])]


def test_interrupted_update_is_atomic_for_readers(spark, store, monkeypatch):
    def replace_rows():
        store.exchange(
            listings(spark, "adf"), listings(spark, "ax", title="new"), "fix"
        )

    def get_state():
        (row_count,) = store.latest_dates().select("stored_rows").first()
        return row_count, " ".join(
            row.id + row.title[0] for row in sorted(store.read().collect())
        )

    with stopping_at(stores, "move_first"):
        replace_rows()
    assert get_state() == (6, "ao bo co do eo fo")
    for move_condition in ("false", "path LIKE '%undated%'", "true"):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            crash_after_partial_write(patch, stores, "move_files", 0, move_condition)
            replace_rows()
        assert get_state() == (5, "an bo co eo xn")
    replace_rows()
    assert get_state() == (5, "an bo co eo xn")
    assert_same_rows(
        spark.read.parquet(store.path).drop("batch", "month"), store.read_whole()
    )


def test_update_reads_only_affected_partitions_and_preserves_other_values(
    spark, store, tmp_path
):
    store.write(listings(spark, "x").selectExpr("*", "'me' AS author"), "second")
    corrupt_files(tmp_path.rglob("month=20*/part-*"))
    store.update(
        listings(spark, "x", price="1 tỷ").select("id", "date", "title", "price"), "fix"
    )
    matched_df = store.find(listings(spark, "fx")).select(
        "id", "title", "price", "author"
    )
    assert sorted(matched_df.collect()) == [
        ("f", "old", None, None),
        ("x", None, "1 tỷ", "me"),
    ]
    assert [
        path.parts[-3] for path in tmp_path.glob("*/_replaced/*/month=*/part-*")
    ] == ["batch=second"]


@pytest.mark.parametrize("format", ["parquet", "orc", "json", "csv"])
def test_widens_column_types_to_fit_new_values(spark, tmp_path, format):
    store = FileStore(spark, str(tmp_path), format)
    store.write(
        listings(spark, "a").selectExpr(
            "*", "3 AS floors", "7S AS views", "NULL AS unknown"
        )
    )
    store.write(
        listings(spark, "b").selectExpr("*", "2.5D AS Floors", f"{2**40} AS views")
    )
    store.write(listings(spark, "c").selectExpr("*", "NULL AS floors", "1Y AS views"))
    df = store.read().orderBy("id")
    assert df.dtypes[11:] == [("floors", "double"), ("views", "bigint")]
    assert [row[11:] for row in df.collect()] == [(3, 7), (2.5, 2**40), (None, 1)]


def test_rejects_entire_batch_with_incompatible_column_type(spark, store):
    store.write(listings(spark, "x").selectExpr("*", f"{2**60 + 1} AS views"))
    with pytest.raises(
        ValueError, match="'views' holds bigint, and cannot take double"
    ):
        store.write(
            listings(spark, "y").selectExpr("*", "0.5D AS views", "'me' AS author")
        )
    assert (
        collect_ids(store.read()) == "abcdefx" and "author" not in store.read().columns
    )
