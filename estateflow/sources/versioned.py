"""Versioned result tables with atomic commits, stored as plain Parquet folders.

Each commit writes a new folder ``<number>-<first>-<kind>-<attempt>`` and becomes visible once its commit marker exists.
Readers therefore never see a partial write, an interrupted job leaves the table unchanged, and no file is ever
overwritten or deleted. A folder covers all versions from ``first`` to ``number``, so one that starts at 0
is a full snapshot. Concurrent writers are not supported.
"""

import math
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from estateflow.sources.filesystem import exists, mark, list_numbered_folders
from estateflow.workspace import new_folder

# Tiered compaction: every 16th merge compacts the previous 15 versions, every 256th the previous 255, and so on.
# This keeps a table to a few dozen folders and rewrites each row only a few times, even in a long-running stream.
FOLD_EVERY = 16

_COMMITTED = "_COMMITTED"
_FOLDER_NAME = (
    "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1) AS _folder"
)


class _Version(NamedTuple):
    """A version folder of kind ``rows`` (inserts only) or ``changes`` (``_change`` may be 'replace' or 'remove')."""

    number: int
    first: int
    kind: str
    folder: str


class VersionedTable:
    """A versioned table at ``path``. Merges and empty reads require ``schema``; updates and deletes also need ``keys``.

    Each version is sorted by ``order``, so that filters on those columns can skip most of its files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.order = order
        self._committed: set[str] = set()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``."""
        if versions := self._live_versions(before):
            return self._rows(versions)
        if self.schema is None:
            raise FileNotFoundError(f"no table has been written to {self.path}")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def next_version(self) -> int:
        return max((version.number + 1 for version in self._live_versions()), default=0)

    def replace(self, rows: DataFrame) -> DataFrame:
        """Replace the table's contents with ``rows`` and return a DataFrame over the written files."""
        folder = self._commit(self.next_version(), 0, rows)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def merge(
        self, version_number: int, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Commit ``version_number``, deleting rows that match the keys in ``removed`` and then inserting ``added``.

        Only the changes are written, apart from periodic compaction. This is a no-op if the table has already
        reached that version, so retries are idempotent.
        """
        versions = self._live_versions()
        if versions and versions[0].number >= version_number:
            return
        to_compact = [
            version
            for version in versions
            if version.number > version_number - _compaction_span(version_number)
        ]
        is_snapshot = len(to_compact) == len(versions)

        rows = added.selectExpr(*self.schema.names)
        if removed is added and not is_snapshot:
            rows = rows.selectExpr("*", "'replace' AS _change")
        elif removed is not None and not is_snapshot:
            rows = self._with_removals(rows, removed)
        if to_compact:
            existing = self._rows(to_compact)
            existing = (
                existing
                if removed is None
                else existing.join(removed.select(*self.keys), self.keys, "left_anti")
            )
            rows = rows.unionByName(existing, allowMissingColumns=True)
            if self.keys and not is_snapshot:
                rows = self._with_removals(
                    rows, self._scan(to_compact).filter("_change IS NOT NULL")
                )
        self._commit(
            version_number,
            (
                0
                if is_snapshot
                else min([version_number, *(version.first for version in to_compact)])
            ),
            rows,
        )

    def upsert(self, version_number: int, rows: DataFrame) -> None:
        """Upsert ``rows`` by key and commit the result as ``version_number``."""
        self.merge(version_number, rows, rows)

    def _with_removals(self, rows: DataFrame, removed: DataFrame) -> DataFrame:
        return rows.unionByName(
            removed.selectExpr(*self.keys, "'remove' AS _change"),
            allowMissingColumns=True,
        )

    def _commit(self, version_number: int, first: int, rows: DataFrame) -> str:
        kind = "changes" if "_change" in rows.columns else "rows"
        folder = (
            f"{self.path}/{version_number:08d}-{first:08d}-{kind}-{uuid.uuid4().hex}"
        )
        (rows.orderBy(*self.order) if self.order else rows).write.parquet(folder)
        mark(self.spark, folder, _COMMITTED)
        return folder

    def _live_versions(self, before: int | None = None) -> list[_Version]:
        """List the committed versions not superseded by a later compaction or snapshot, newest first."""
        versions = []
        upper_bound = math.inf if before is None else before
        for name in list_numbered_folders(self.spark, self.path):
            number, first, kind, _ = name.split("-")
            folder = f"{self.path}/{name}"
            if int(number) < upper_bound and (
                folder in self._committed
                or exists(self.spark, f"{folder}/{_COMMITTED}")
            ):
                self._committed.add(folder)
                versions.append(_Version(int(number), int(first), kind, folder))
                upper_bound = int(first)
        return versions

    def _scan(self, versions: list[_Version]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType(list(self.schema)).add("_change", "string")
        )
        return reader.parquet(*(version.folder for version in versions)).selectExpr(
            "*", _FOLDER_NAME
        )

    def _rows(self, versions: list[_Version]) -> DataFrame:
        """Merge ``versions`` on read, dropping rows replaced or deleted by a later version in the list."""
        change_versions = [version for version in versions if version.kind == "changes"]
        if not change_versions:
            return self.spark.read.load(
                [version.folder for version in versions], "parquet", self.schema
            )
        if not (self.schema and self.keys):
            raise ValueError(
                f"{self.path} holds changes, which cannot be applied without its schema and keys"
            )

        alias_exprs = [
            f"{column} AS _changed_{column}" for column in (*self.keys, "_folder")
        ]
        changes = (
            self._scan(change_versions)
            .filter("_change IS NOT NULL")
            .selectExpr(*alias_exprs)
        )
        is_outdated = " AND ".join(
            [
                *(f"{key} = _changed_{key}" for key in self.keys),
                "_folder < _changed__folder",
            ]
        )
        rows = self._scan(versions).filter("_change IS DISTINCT FROM 'remove'")
        return rows.join(changes, expr(is_outdated), "left_anti").drop(
            "_change", "_folder"
        )


def _compaction_span(version_number: int) -> int:
    """Return how many versions are compacted into ``version_number``, including itself."""
    span = 1
    while (version_number + 1) % (span * FOLD_EVERY) == 0:
        span *= FOLD_EVERY
    return span


def publish_table(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Replace the table ``name`` in ``output_dir`` (a new workspace folder by default) and read it back."""
    spark = rows.sparkSession
    return VersionedTable(
        spark, f"{output_dir or new_folder(spark, name)}/{name}"
    ).replace(rows)
