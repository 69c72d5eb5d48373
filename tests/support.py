"""Test helpers for building input tables, comparing results and injecting failures."""

import math
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from estateflow.catalog import load_reference_queries
from estateflow.plans.ingest.journal import Journal, LoadTarget
from estateflow.schemas import SNAPSHOT_RECORD_SCHEMA, TABLE_SCHEMAS
from estateflow.sources.stores import ConnectorStore


def build_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named table's schema. Missing fields are null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def create_df(spark, name, rows):
    return spark.createDataFrame(build_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(directory, **tables):
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), f"{directory}/{name}.parquet"
        )
    return str(directory)


def create_connector_store(spark, directory, table_names):
    """Create a ConnectorStore with one Parquet directory per table, preserving any existing data."""
    tables = {name: {"path": f"{directory}/tables/{name}"} for name in table_names}
    for path in (Path(options["path"]) for options in tables.values()):
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            to_arrow_schema(SNAPSHOT_RECORD_SCHEMA).empty_table(),
            path / "empty.parquet",
        )
    return ConnectorStore(spark, "parquet", tables)


def create_journal(spark, output_dir):
    return Journal(spark, LoadTarget.in_folder(spark, str(output_dir)))


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def corrupt_files(files):
    """Overwrite data files with invalid content so that any job that reads them fails."""
    files = list(files)
    assert files
    for path in files:
        path.write_text("spoilt for the test")


@cache
def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def stated_result(data_dir, name):
    """Run the named DuckDB reference query and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(load_reference_queries()[name]))


def records(rows):
    """Convert a DataFrame, an Arrow table or an iterable of dicts to a list of dicts."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def select_fields(row, *columns):
    return {name: row[name] for name in columns}


def get_row_key(row, key_columns):
    return tuple(row[name] for name in key_columns)


def group_rows(rows, *key_columns):
    groups = {}
    for row in records(rows):
        groups.setdefault(get_row_key(row, key_columns), []).append(row)
    return groups


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows match, including duplicates, ignoring order and comparing floats within a tolerance."""

    def sort_key(row):
        values = [row[name] for name in sorted(row)]
        floats = [value for value in values if isinstance(value, float)]
        return (
            repr([0.0 if isinstance(value, float) else value for value in values]),
            floats,
        )

    def values_equal(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual = sorted(records(actual), key=sort_key)
    expected = sorted(records(expected), key=sort_key)
    for row, expected_row in zip(actual, expected):
        matches = row.keys() == expected_row.keys() and all(
            values_equal(row[name], expected_row[name]) for name in row
        )
        assert (
            matches
        ), f"got {row}\nnot {expected_row}\n({len(actual)} rows against {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows against {len(expected)}"


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df):
    """Execute a DataFrame and return its physical plan, including adaptive query execution changes."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


class SimulatedCrash(Exception):
    """Raised to simulate the job being killed."""


def crash_after_partial_write(monkeypatch, owner, name, df_index, condition):
    """Patch a writer to write only the rows of argument ``df_index`` that match ``condition``, then crash."""
    original_write = getattr(owner, name)

    def write_and_crash(*args, **kwargs):
        original_write(
            *args[:df_index],
            args[df_index].where(condition),
            *args[df_index + 1 :],
            **kwargs,
        )
        raise SimulatedCrash

    monkeypatch.setattr(owner, name, write_and_crash)


@contextmanager
def stopping_at(owner, name, when=lambda *args: True):
    """Inject a crash before a call whose positional arguments satisfy ``when``, and assert that the block raises it."""
    original = getattr(owner, name)

    def maybe_crash(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, maybe_crash)
        yield


@contextmanager
def overtaken_at(owner, name, other_job):
    """Simulate a race by running ``other_job`` to completion just before the first call to the patched function."""
    original = getattr(owner, name)

    def run_other_job_first(*args, **kwargs):
        patch.undo()
        other_job()
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, run_other_job_first)
        yield
