"""Helpers for reading corpus tables, locating tokenizer files, and filtering large tables by key."""

import os

from pyspark.sql import DataFrame, SparkSession

from estateflow.sources.tables import repartition_small_scan, table_path
from estateflow.workspace import materialize

MAX_BROADCAST_BYTES = 32 * 2**20
# Worst-case bytes per sparse integer key in Spark's hash table, whose arrays grow by doubling.
_BYTES_PER_KEY = 128


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents``, ``embeddings`` or ``pages``, partitioned to use all cores."""
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, name)))


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"give the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(directory, name)


def semi_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows whose key is in ``keys``, which must have a single integer column and be cheap to count."""
    return rows.join(_broadcast_if_small(keys), keys.columns, "left_semi")


def anti_join_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return rows whose key is null or not in ``keys``."""
    return rows.join(_broadcast_if_small(keys), keys.columns, "left_anti")


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the duplicated values of an integer key column. Only that column is shuffled."""
    counts = rows.select(key).dropna().groupBy(key).count()
    return materialize(counts.filter("count > 1").select(key), "repeated")


def deduplicate_rows(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Drop duplicate rows. Only rows with a key in ``repeated`` are compared, so there is no shuffle if it is empty."""
    if repeated.isEmpty():
        return rows
    return anti_join_keys(rows, repeated).unionByName(
        materialize(semi_join_keys(rows, repeated).distinct(), "distinct")
    )


def _broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast small key sets to avoid shuffling full texts; otherwise hint a sort-merge join."""
    # Without a hint, Spark would estimate from the compressed file size, a small fraction of the in-memory size.
    return keys.hint(
        "broadcast" if keys.count() * _BYTES_PER_KEY <= MAX_BROADCAST_BYTES else "merge"
    )
