"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a Parquet file or a folder of them."""

from pyspark.sql import DataFrame, SparkSession

from estateflow.schemas import TABLE_SCHEMAS
from estateflow.sources.files import ANY_FILE_AGE
from estateflow.sources.filesystem import exists
from estateflow.sources.stores import FileStore

# Approximate input size per core for each micro-batch when streaming a backlog.
STREAM_BYTES_PER_CORE = 256 * 2**20


class LiveListings(str):
    """A ``data_dir`` whose ``listings`` table is read from a live store, so any report can run against that store."""

    store: FileStore

    def __new__(cls, data_dir: str, store: FileStore) -> "LiveListings":
        instance = super().__new__(cls, data_dir)
        instance.store = store
        return instance


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    if name == "listings" and isinstance(data_dir, LiveListings):
        return data_dir.store.read().select(*TABLE_SCHEMAS[name].names)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def listings_store(spark: SparkSession, data_dir: str) -> FileStore:
    """Return a store for reading the ``listings`` table, including any extra columns in its files."""
    if isinstance(data_dir, LiveListings):
        return data_dir.store
    if not exists(spark, path := table_path(data_dir, "listings")):
        raise FileNotFoundError(path)
    return FileStore(spark, path)


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table delivered by another team, raising on missing columns instead of reading them as null."""
    actual_columns = spark.read.parquet(table_path(data_dir, name)).columns
    if missing_columns := [
        column for column in TABLE_SCHEMAS[name].names if column not in actual_columns
    ]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing_columns)}")
    return read_table(spark, data_dir, name)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it is too small for Spark to split. Larger scans are unchanged.

    Pages and listings compress so well that a few megabytes of Parquet take seconds to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def read_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured pages, partitioned for parsing on all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "page_snapshots"))


def read_market(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the listings and feeds tables, with listings partitioned for text analysis on all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "listings")), read_table(
        spark, data_dir, "feeds"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files as they arrive, using its declared schema."""
    batch_bytes = STREAM_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # The file source treats a plain path as a folder; a glob pattern can also match a single file.
    pattern = f"{data_dir}/{{{name}.parquet}}"
    return spark.readStream.load(
        pattern,
        "parquet",
        TABLE_SCHEMAS[name],
        maxBytesPerTrigger=batch_bytes,
        **ANY_FILE_AGE,
    )
