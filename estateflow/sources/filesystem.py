"""File system utilities built on the Hadoop FileSystem API, using Spark's Hadoop configuration."""

import datetime
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop file system and the fully qualified path for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = hadoop_path(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)


def mark(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an empty marker file in a folder. Unlike writing a folder of data, this is atomic."""
    filesystem, path = hadoop_path(spark, f"{folder}/{marker}")
    filesystem.createNewFile(path)


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, location: str) -> str:
    filesystem, path = hadoop_path(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if the target already exists."""
    filesystem, target_path = hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def move_first(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder to a target that concurrent jobs may also write. Return whether this call won the race.

    If the target folder already exists, Hadoop nests the source inside it, so a rename that loses the race is undone.
    """
    (filesystem, source_path), target_path = (
        hadoop_path(spark, source),
        hadoop_path(spark, target)[1],
    )
    filesystem.mkdirs(target_path.getParent())
    if not filesystem.exists(target_path) and filesystem.rename(
        source_path, target_path
    ):
        if not exists(spark, nested_path := f"{target}/{source_path.getName()}"):
            return True
        move(spark, nested_path, source)
    if not filesystem.exists(target_path):
        raise OSError(f"cannot move {source} to {target}")
    return False


@contextmanager
def replacing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a temporary output folder that replaces ``parent/name`` if the block succeeds.

    The previous version is archived under ``parent/_replaced``.
    """
    attempt_name = f"{name}-{uuid.uuid4().hex}"
    yield f"{parent}/_unfinished/{attempt_name}"
    if exists(spark, f"{parent}/{name}"):
        move(spark, f"{parent}/{name}", f"{parent}/_replaced/{attempt_name}")
    move(spark, f"{parent}/_unfinished/{attempt_name}", f"{parent}/{name}")


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a staging folder in ``parent`` that is hidden from Spark's readers and deleted on exit."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    filesystem, path = hadoop_path(spark, folder)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def find_stale_staging_folders(
    spark: SparkSession, parent: str, cutoff_date: datetime.date
) -> list[str]:
    """Return ``staging`` folders that killed jobs left in ``parent``, last modified before ``cutoff_date``."""

    def get_modified_date(folder: str) -> datetime.date:
        filesystem, path = hadoop_path(spark, folder)
        return datetime.date.fromtimestamp(
            filesystem.getFileStatus(path).getModificationTime() / 1000
        )

    folders = (f"{parent}/{name}" for name in glob_paths(spark, parent, "_staging-*"))
    return [folder for folder in folders if get_modified_date(folder) < cutoff_date]


def claim(spark: SparkSession, location: str, owner: str) -> bool:
    """Create a claim folder for ``owner`` unless one exists, and return whether ``owner`` holds the claim.

    Among concurrent attempts, only one rename creates the folder; the others fail or end up nested inside it.
    """
    filesystem, path = hadoop_path(spark, location)
    with staging(spark, posixpath.dirname(location)) as staging_folder:
        write_text(spark, f"{staging_folder}/owner", owner)
        if not filesystem.exists(path):
            filesystem.rename(hadoop_path(spark, staging_folder)[1], path)
    return get_claim_owner(spark, location) == owner


def get_claim_owner(spark: SparkSession, location: str) -> str | None:
    """Return the owner of a folder created by ``claim``, or None if it is unclaimed."""
    return (
        read_text(spark, f"{location}/owner")
        if exists(spark, f"{location}/owner")
        else None
    )


def glob_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``parent`` that match a glob pattern, relative to ``parent``."""
    filesystem, base_path = hadoop_path(spark, parent)
    root = base_path.toString().rstrip("/")
    glob = re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", root) + f"/{pattern}"
    matches = filesystem.globStatus(
        getattr(spark._jvm, "org.apache.hadoop.fs.Path")(glob)
    )
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
    # Fetch all paths as a single "{path,path}" string, because each Py4J call into the JVM is slow.
    joined_paths = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return sorted(f",{joined_paths[1:-1]}".split(f",{root}/")[1:])


def list_names(spark: SparkSession, location: str) -> list[str]:
    """List a folder's entry names in sorted order. A missing path has none; a file lists its own name."""
    if names := glob_paths(spark, location, "*"):
        return names
    filesystem, path = hadoop_path(spark, location)
    return [path.getName()] if filesystem.isFile(path) else []


def list_numbered_folders(spark: SparkSession, parent: str) -> list[str]:
    """List the names in ``parent`` that have an eight-digit prefix, in descending order."""
    return [
        name
        for name in reversed(glob_paths(spark, parent, "*"))
        if re.fullmatch(r"[0-9]{8}-[\w-]+", name)
    ]
