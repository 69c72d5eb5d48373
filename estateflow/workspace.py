"""Shared workspace folder for intermediate tables and default job outputs.

Lineage is truncated by writing Parquet to shared storage, so losing an executor never loses data.
"""

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from estateflow.session import is_local
from estateflow.sources.filesystem import hadoop_path

_scoped_temp_tables: ContextVar[list[str] | None] = ContextVar(
    "short_lived_tables", default=None
)


def get_workspace_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="estateflow-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a new, unique workspace path."""
    return f"{get_workspace_root(spark)}/estateflow/{label}-{uuid.uuid4().hex}"


def get_owner_folder(spark: SparkSession, label: str, owner: str) -> str:
    """Return a deterministic workspace path for ``label`` and ``owner``."""
    return f"{get_workspace_root(spark)}/estateflow/{label}-{hashlib.sha256(owner.encode()).hexdigest()[:32]}"


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to a new workspace table and read it back (using ``spark``, if given).

    The table is deleted when the enclosing ``short_lived_tables`` block exits, or otherwise on application exit.
    """
    spark = spark or df.sparkSession
    folder = new_folder(spark, label)
    df.write.parquet(folder)
    register_for_cleanup(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


def register_for_cleanup(spark: SparkSession, folder: str) -> None:
    """Register a folder this application just created for the same cleanup as a table from ``materialize``."""
    if (folders := _scoped_temp_tables.get()) is not None:
        folders.append(folder)
    else:
        filesystem, path = hadoop_path(spark, folder)
        filesystem.deleteOnExit(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit, so they don't accumulate in long-running jobs."""
    folders: list[str] = []
    token = _scoped_temp_tables.set(folders)
    try:
        yield
    finally:
        _scoped_temp_tables.reset(token)
        for folder in folders:
            _delete_folder(spark, folder)


def run_stages(
    df: DataFrame, stages: Mapping[str, Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Run named stages in order, materializing each stage's output as the input to the next.

    The workspace holds at most two outputs and one stage's temporary tables at a time. The final output has the
    same lifetime as a table from ``materialize``.
    """
    spark, previous_folder = df.sparkSession, None
    for name, stage in stages.items():
        folder = new_folder(spark, name)
        with short_lived_tables(spark):
            result = stage(df)
            result.write.parquet(folder)
        register_for_cleanup(spark, folder)
        if previous_folder:
            _delete_folder(spark, previous_folder)
        df = spark.read.schema(result.schema).parquet(folder)
        previous_folder = folder
    return df


def _delete_folder(spark: SparkSession, folder: str) -> None:
    filesystem, path = hadoop_path(spark, folder)
    filesystem.delete(path, True)
