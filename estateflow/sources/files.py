"""Read and write whole text files as ``(path, content)`` rows, with paths relative to a root directory.

Spark's writers generate their own file names. When the name matters, tasks write, list and read the
files directly through ``pyarrow.fs``, which supports local and mounted disks, HDFS, S3, GCS and Azure.
"""

import math
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched, filterfalse

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pandas_udf,
    regexp_replace,
    replace,
    try_url_decode,
)
from pyspark.sql.types import BooleanType

from estateflow.session import default_settings, limit_arrow_batches, task_count
from estateflow.sources.filesystem import exists, hadoop_path, make_folder
from estateflow.workspace import materialize, short_lived_tables

FILES_PER_CORE_AND_BATCH = 2000
# By default, the file stream source ignores files more than a week older than the newest file.
ANY_FILE_AGE = {"maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_PARTIAL_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.partial")
_ESCAPES = {
    "%": "%25",
    ":": "%3A",
    r"\x00": "%00",
    r"(?<![^/])\.": "%2E",
    r"(?<![^/])_|_\z": "%5F",
}
_HIDDEN_PATH_PATTERN = r"(?<![^/])(?:\.|_[^/=]*+\z)|\._COPYING_\z"
_FILE_BATCH_SIZE = 64
_BUFFER_BYTES = 2**16


def arrow_uri(spark: SparkSession, root: str) -> str:
    """Convert ``root`` to a URI that ``pyarrow.fs`` accepts."""
    _, path = hadoop_path(spark, root)
    return re.sub(r"^s3[an]:", "s3:", path.toUri().toASCIIString())


def _join_path(base: str, relative: str) -> str:
    if {"", ".", ".."} & set(relative.split("/")):
        raise ValueError(f"{relative!r} is not a plain relative path")
    return f"{base}/{relative}"


@contextmanager
def complete_file(filesystem: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a temporary file that is renamed to ``path`` only if the block succeeds."""
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.partial"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def write_files(files: DataFrame, root: str, backup_dir: str | None = None) -> None:
    """Write each row as a UTF-8 file under ``root``, skipping files that already exist.

    Files are renamed into place only when complete, so retried tasks and restarted jobs can safely skip them. If
    ``backup_dir`` is set, an existing file with different content is backed up there and then atomically replaced.
    """
    uri, backup_uri = (
        location and arrow_uri(files.sparkSession, location)
        for location in (root, backup_dir)
    )

    def back_up_if_changed(
        filesystem: fs.FileSystem, target: str, path: str, content: pa.Buffer
    ) -> bool:
        with filesystem.open_input_file(target) as stream:
            if (existing_content := stream.read_buffer()) == content:
                return False
        backup_fs, base = fs.FileSystem.from_uri(backup_uri)
        with complete_file(backup_fs, _join_path(base, path)) as stream:
            stream.write(existing_content)
        return True

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            paths = batch["path"].to_pylist()
            targets = filesystem.get_file_info(
                [_join_path(base, path) for path in paths]
            )
            for path, target, content in zip(paths, targets, batch["content"]):
                is_new = target.type == fs.FileType.NotFound
                if is_new or (
                    backup_uri
                    and back_up_if_changed(
                        filesystem, target.path, path, content.as_buffer()
                    )
                ):
                    with complete_file(filesystem, target.path) as stream:
                        stream.write(content.as_buffer())
            yield batch.select(["path"])

    limit_arrow_batches(files.sparkSession)
    _force_execution(
        files.select("path", "content").mapInArrow(write_batches, "path string")
    )


def move_files(files: DataFrame, root: str, target_dir: str) -> None:
    """Move each file from ``root/path`` to ``root/target_dir/path``, skipping files that no longer exist."""
    uri = arrow_uri(files.sparkSession, root)

    def move_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                source = _join_path(base, path)
                target = _join_path(base, f"{target_dir}/{path}")
                if filesystem.get_file_info(source).is_file:
                    filesystem.create_dir(posixpath.dirname(target))
                    filesystem.move(source, target)
            yield batch

    repartitioned = files.select("path").repartition(
        task_count(files.sparkSession), "path"
    )
    _force_execution(repartitioned.mapInArrow(move_batches, "path string"))


def _force_execution(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def source_path(spark: SparkSession, root: str) -> Column:
    """Return the source file path of each row in a file scan, relative to ``root``."""
    _, path = hadoop_path(spark, root)
    depth = len(re.findall("/[^/]", path.toString()))
    return unescape_path(
        regexp_replace("_metadata.file_path", f"^[^/]*(/+[^/]+){{{depth}}}/", "")
    )


def list_files(spark: SparkSession, root: str, subdirs: Sequence[str]) -> DataFrame:
    """Return the ``path`` and ``length`` of each file Spark would scan in ``subdirs`` of ``root``, without opening it."""
    files = spark.read.load(
        [f"{root}/{name}" for name in subdirs], "binaryFile", recursiveFileLookup=True
    )
    return _with_relative_paths(files, root, "length")


def path_exists(spark: SparkSession, root: str, name: Column | str) -> Column:
    """Return whether ``name`` exists under ``root``. Tasks look up each name directly, so ``root`` is never listed."""
    uri = arrow_uri(spark, root)

    @pandas_udf(BooleanType())
    def entry_exists(names: pd.Series) -> pd.Series:
        filesystem, base = fs.FileSystem.from_uri(uri)
        entries = filesystem.get_file_info(
            [_join_path(base, entry_name) for entry_name in names]
        )
        return pd.Series(
            [entry.type != fs.FileType.NotFound for entry in entries], dtype=bool
        )

    return entry_exists.asNondeterministic()(name)


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism, since Spark would start one task per small directory."""
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(num_tasks)}


def _with_relative_paths(
    files: DataFrame, root: str, value_expr: str = "CAST(content AS STRING)"
) -> DataFrame:
    _, path = hadoop_path(files.sparkSession, root)
    return files.selectExpr(
        f"substr(path, {len(path.toString()) + 2}) AS path", value_expr
    )


def read_files(
    spark: SparkSession, root: str, depth: int, wanted: Column | None = None
) -> DataFrame:
    """Read every fully written file ``depth`` directories below ``root`` as one row, including hidden files.

    Tasks list the tree level by level, repartitioning after each level, so no process holds the full listing.
    Directories and files whose ``path`` fails the ``wanted`` predicate are not opened.
    """
    if not exists(spark, root):
        return spark.createDataFrame([], "path string, content string").limit(0)
    return _with_contents(_list_tree(spark, root, depth, wanted), root)


def _list_tree(
    spark: SparkSession, root: str, depth: int, wanted: Column | None
) -> DataFrame:
    uri = arrow_uri(spark, root)

    def list_entries(
        batches: Iterator[pa.RecordBatch], kind: fs.FileType
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for directory in batch["path"].to_pylist():
                entries = filesystem.get_file_info(
                    fs.FileSelector(posixpath.join(base, directory))
                )
                names = filterfalse(
                    _PARTIAL_FILE_PATTERN.fullmatch,
                    (entry.base_name for entry in entries if entry.type == kind),
                )
                yield pa.record_batch(
                    {
                        "path": pa.array(
                            [posixpath.join(directory, name) for name in names],
                            pa.string(),
                        )
                    }
                )

    paths = spark.sql("SELECT '' AS path")
    for kind in [*[fs.FileType.Directory] * depth, fs.FileType.File]:
        paths = paths.mapInArrow(partial(list_entries, kind=kind), "path string")
        paths = (paths if wanted is None else paths.where(wanted)).repartition(
            task_count(spark), "path"
        )
    return paths


def _with_contents(paths: DataFrame, root: str) -> DataFrame:
    uri = arrow_uri(paths.sparkSession, root)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(uri)

        def read_content(path: str) -> bytes:
            with filesystem.open_input_stream(
                _join_path(base, path), compression=None
            ) as stream:
                return stream.read()

        for batch in batches:
            for paths in batched(batch["path"].to_pylist(), _FILE_BATCH_SIZE):
                yield pa.record_batch(
                    {
                        "path": paths,
                        "content": pa.array(map(read_content, paths), pa.binary()),
                    }
                )

    files = paths.mapInArrow(read_batches, "path string, content binary")
    return files.selectExpr("path", "CAST(content AS STRING) AS content")


def escape_path(path: Column | str) -> Column:
    """Percent-encode the characters of a relative path that are unsafe for file systems or Spark's file listing.

    Spark ignores names that start with ``_`` or ``.``, or end in ``._COPYING_``, and cannot open names with a colon.
    """
    for pattern, replacement in _ESCAPES.items():
        path = regexp_replace(path, pattern, replacement)
    return path


def unescape_path(path: Column | str) -> Column:
    """Reverse ``escape_path``. A path with invalid percent-encoding is returned unchanged."""
    return coalesce(try_url_decode(replace(path, lit("+"), lit("%2B"))), path)


def stream_files(spark: SparkSession, root: str) -> DataFrame:
    """Stream files as they arrive under ``root``. Spark lists them, so encode their paths with ``escape_path``."""
    make_folder(spark, root)
    options = {
        "maxFilesPerTrigger": FILES_PER_CORE_AND_BATCH
        * spark.sparkContext.defaultParallelism,
        **ANY_FILE_AGE,
    }
    with default_settings(spark, listing_settings(spark)):
        files = spark.readStream.load(
            root, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True, **options
        )
    return _with_relative_paths(files, root)


def stream_files_with_log(
    spark: SparkSession, root: str, depth: int, log: str
) -> DataFrame:
    """Stream files ``depth`` directories below ``root`` when there are too many for ``stream_files`` to track.

    Spark's file source collects and retains every file's status on the driver. Instead, each call lists the tree in
    tasks and appends new paths to the ``log`` table. That table is the streaming source, and tasks read the logged files.
    """
    make_folder(spark, root)
    make_folder(spark, log)
    with short_lived_tables(spark):
        current_paths = _list_tree(
            spark, root, depth, ~col("path").rlike(_HIDDEN_PATH_PATTERN)
        )
        logged_paths = spark.read.load(log, "parquet", "path string")
        new_paths = materialize(
            current_paths.join(logged_paths, "path", "left_anti"), "arrivals"
        )
        if count := new_paths.count():
            new_paths.repartition(
                math.ceil(count / FILES_PER_CORE_AND_BATCH)
            ).write.parquet(log, "append")
    options = {
        "maxFilesPerTrigger": spark.sparkContext.defaultParallelism,
        **ANY_FILE_AGE,
    }
    paths = spark.readStream.load(log, "parquet", "path string", **options)
    return _with_contents(
        paths.repartition(spark.sparkContext.defaultParallelism, "path"), root
    )
