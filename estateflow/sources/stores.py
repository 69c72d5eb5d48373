"""Storage backends for the per-feed listing tables that load jobs append to and analysts query."""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import ClassVar, Protocol, runtime_checkable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, expr, lit, struct
from pyspark.sql.types import StructType

from estateflow.operators.joins import build_pushdown_filter
from estateflow.operators.listings import merge_latest_dates, latest_dates
from estateflow.schemas import (
    FEED_TOTALS_SCHEMA,
    LISTING_COLUMNS,
    TABLE_SCHEMAS,
    empty_dataframe,
)
from estateflow.sources.evolution import evolve_schema
from estateflow.sources.files import list_files, move_files, source_path
from estateflow.sources.filesystem import (
    exists,
    glob_paths,
    move,
    move_first,
    list_names,
    read_text,
    staging,
    write_text,
)
from estateflow.sources.footers import read_row_group_totals
from estateflow.sources.periods import MONTH, Period
from estateflow.workspace import materialize

# Spark's CSV defaults would split records at line breaks in a title, trim whitespace, and conflate '' with null.
_FORMAT_DEFAULTS = {
    "csv": {
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    },
}

_FILE_SCHEMA = StructType([*TABLE_SCHEMAS["listings"]]).add("table_name", "string")
_BATCH = "batch="
_UPDATE = "batch=update_"
_COLUMNS = "_columns-"
_OUTDATED = "_outdated"


@runtime_checkable
class ListingStore(Protocol):
    """Store interface used by load jobs and readers."""

    # Which feed identifier, 'feed' or 'table_name', the store returns in the ``feed`` column.
    feed_key: ClassVar[str]

    @property
    def address(self) -> str:
        """A string that uniquely identifies this store."""

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the listings of all feeds with a ``feed`` column, optionally filtered to ``period``."""

    def read_table(self, name: str, period: Period | None = None) -> DataFrame:
        """Read one feed's table, optionally filtered to ``period``."""

    def latest_dates(self) -> DataFrame:
        """Return ``feed, stored_rows, max_date`` for each non-empty feed, aggregated at the source."""

    def has_table(self, name: Column) -> Column:
        """Return a boolean column indicating whether rows can be appended to the named table."""

    def dated_feeds(self, feeds: DataFrame) -> DataFrame:
        """Return each ``feed`` with a non-null date, checking at least the given ``(feed, table_name)`` rows."""

    def append(self, rows: DataFrame, batch: str, resumed: bool = False) -> None:
        """Append listings. ``rows`` must include ``table_name`` and be deterministic.

        ``resumed`` indicates that a previous attempt may have written some or all of this ``batch``.
        """


def _materialize_new_rows(existing_rows: DataFrame, rows: DataFrame) -> DataFrame:
    """Return the rows whose ids are not yet stored, materialized so that appending them cannot change the result."""
    existing_ids = existing_rows.select("id").join(rows.select("id"), "id", "left_semi")
    return materialize(rows.join(existing_ids, "id", "left_anti"), "unstored")


def _folder_name(batch: str) -> str:
    return (
        batch
        if re.fullmatch(r"[a-z0-9-]{1,80}", batch)
        else hashlib.sha256(batch.encode()).hexdigest()
    )


def _with_table_names(rows: DataFrame) -> DataFrame:
    """Default ``table_name`` to ``feed`` if the column is missing."""
    return (
        rows
        if "table_name" in rows.columns
        else rows.withColumn("table_name", col("feed"))
    )


@dataclass(frozen=True)
class FileStore:
    """File-based store for all feeds, laid out as ``batch=<name>/month=<yyyy-MM>/<files>`` in any Spark format.

    Each batch is staged and committed with a single rename, so readers see all of it or none. Most feeds add only a
    few rows a day, so tables share files, sorted by ``table_name``. A new store created with ``folder_per_table``
    also partitions each month by table, which suits a small number of large feeds.

    The store may be seeded with externally written files in ``path`` and with the listings in ``history``.
    Both are read in place and never modified. Columns missing from some rows are filled with null.
    """

    spark: SparkSession
    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    history: DataFrame | None = None
    folder_per_table: bool = False

    feed_key: ClassVar[str] = "feed"

    @property
    def address(self) -> str:
        return self.path

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the listings of all feeds with all their columns, pruning month partitions outside ``period``."""
        return self.read_whole(period).drop("table_name")

    def read_table(self, name: str, period: Period | None = None) -> DataFrame:
        return (
            _with_table_names(self.read_whole(period))
            .filter(col("table_name") == name)
            .select(*LISTING_COLUMNS)
        )

    def read_appended(self) -> DataFrame:
        """Read the stored listings, excluding ``history``."""
        return replace(self, history=None).read()

    def read_whole(self, period: Period | None = None) -> DataFrame:
        """Like ``read``, but include ``table_name`` if any file has it, as needed for a full copy of the store."""
        names = list_names(self.spark, self.path)
        batch_dfs = self._batch_parts(names)
        if any(
            name.startswith(_UPDATE)
            for name in set(list_names(self.spark, self.path)) - set(names)
        ):
            # Retry: a concurrent update may have moved files before they were listed.
            return self.read_whole(period)
        if period:
            batch_dfs = [df.filter(period.may_touch(col("month"))) for df in batch_dfs]
        dfs = [
            *self._foreign_parts(names, period),
            *(df.drop("month", "_file") for df in batch_dfs),
        ]
        if any("table_name" in df.columns for df in dfs):
            dfs = [_with_table_names(df) for df in dfs]
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        df = reduce(
            union_by_name, dfs, empty_dataframe(self.spark, TABLE_SCHEMAS["listings"])
        )
        return df.filter(period.holds(col("date"))) if period else df

    def find(self, keys: DataFrame) -> DataFrame:
        """Look up appended listings, with ``table_name``, for ``id, date`` keys. Scans only the keys' months."""
        return (
            self._in_months_of(keys)
            .join(keys.select("id"), "id", "left_semi")
            .drop("month", "_file")
        )

    def lacking(self, rows: DataFrame) -> DataFrame:
        """Return the given listings that are not yet in any batch. Scans only their month partitions."""
        return _materialize_new_rows(self._in_months_of(rows), rows)

    def latest_dates(self) -> DataFrame:
        """Return each feed's row count and latest date.

        Appended Parquet is aggregated from footers; ``feed`` and ``date`` are scanned where feeds share a row group.
        """
        return merge_latest_dates(self.tallies())

    def contents(self) -> list[str]:
        """List the names of the batches and any other data. The list changes whenever the store does."""
        return [
            name
            for name in list_names(self.spark, self.path)
            if not name.startswith(("_", "."))
        ]

    def tallies(
        self,
        previous_totals: DataFrame | None = None,
        previous_contents: Collection[str] = (),
    ) -> DataFrame:
        """Return the partial aggregates behind ``latest_dates``, each with an ``is_appended`` flag.

        ``previous_totals``, computed when the store had ``previous_contents``, are reused where still valid.
        """
        names = self.contents()
        added = set(names).difference(previous_contents)
        removed = set(previous_contents).difference(names)
        if previous_totals is None or not all(
            name.startswith(_BATCH) for name in added | removed
        ):
            dfs = [
                latest_dates(df).withColumn("is_appended", lit(False))
                for df in self._foreign_parts(names)
            ]
        elif removed or any(name.startswith(_UPDATE) for name in added):
            dfs = [previous_totals.filter("NOT is_appended")]
        else:
            dfs, names = [previous_totals], added
        return reduce(
            DataFrame.unionByName,
            dfs,
            self._batch_totals(names).withColumn("is_appended", lit(True)),
        )

    def has_table(self, name: Column) -> Column:
        return lit(True)

    def dated_feeds(self, feeds: DataFrame) -> DataFrame:
        return self.latest_dates().filter("max_date IS NOT NULL")

    def append(self, rows: DataFrame, batch: str = "", resumed: bool = False) -> None:
        """Append listings in a single commit. Appending a named ``batch`` is idempotent."""
        rows = rows.select(*_FILE_SCHEMA.names)
        # Folder renames are not atomic on object stores, so a failure can leave even a named batch incomplete.
        if resumed and (
            not batch
            or exists(self.spark, f"{self.path}/{_BATCH}{_folder_name(batch)}")
        ):
            rows, batch = self.lacking(rows), ""
        self.write(rows, batch)

    def write(self, rows: DataFrame, batch: str = "") -> None:
        """Like ``append``, but with schema evolution: extra columns are added to the store or widen existing types.

        Columns prefixed with ``_`` are only written to the files, as metadata for other readers.
        """
        batch_folder = f"{self.path}/{_BATCH}{_folder_name(batch or uuid.uuid4().hex)}"
        if not exists(self.spark, batch_folder):
            with self._staged(_with_table_names(rows)) as staged_path:
                if glob_paths(self.spark, staged_path, "month=*"):
                    move_first(self.spark, staged_path, batch_folder)

    def update(self, updates: DataFrame, batch: str) -> None:
        """Update the appended listings identified by ``id, date`` with the non-null values in ``updates``."""

        def apply_updates(existing_rows: DataFrame) -> DataFrame:
            updated_columns = {
                name: coalesce(col("_new")[name], name)
                for name in updates.columns
                if name != "id"
            }
            joined = existing_rows.join(
                updates.select("id", struct("*").alias("_new")), "id", "left"
            )
            return joined.withColumns(updated_columns).drop("_new")

        self._rewrite(self._files_with(updates), batch, apply_updates)

    def exchange(self, delete_keys: DataFrame, rows: DataFrame, batch: str) -> None:
        """Delete the appended listings with the ``id, date`` of ``delete_keys`` and insert ``rows`` in one commit."""

        def delete_and_insert(existing_rows: DataFrame) -> DataFrame:
            retained_rows = existing_rows.join(
                delete_keys.select("id"), "id", "left_anti"
            )
            return retained_rows.unionByName(
                rows.select(*_FILE_SCHEMA.names), allowMissingColumns=True
            )

        self._rewrite(self._files_with(delete_keys), batch, delete_and_insert)

    def files(self) -> DataFrame:
        """List ``path, batch, month, bytes`` for every appended file, without opening any."""
        if not (
            batches := [name for name in self.contents() if name.startswith(_BATCH)]
        ):
            return empty_dataframe(
                self.spark,
                StructType.fromDDL(
                    "path string, batch string, month string, bytes bigint"
                ),
            )
        partition_exprs = (
            f"regexp_extract(path, '{name}=([^/]*)') AS {name}"
            for name in ("batch", "month")
        )
        return list_files(self.spark, self.path, batches).selectExpr(
            "path", *partition_exprs, "length AS bytes"
        )

    def read_files(self, files: DataFrame) -> DataFrame:
        """Read the listings, with ``month``, from the given store files. ``files`` should be cheap to evaluate."""
        paths = files.selectExpr("path AS _file")
        return (
            self._in_months(files)
            .filter(build_pushdown_filter(paths, "_file"))
            .join(paths, "_file", "semi")
            .drop("_file")
        )

    def merge(self, files: DataFrame, batch: str) -> None:
        """Compact the given ``files`` into one batch that replaces them in a single commit."""
        self._rewrite(files, batch, lambda rows: rows)

    def _files_with(self, keys: DataFrame) -> DataFrame:
        matched_rows = self._in_months_of(keys).join(
            keys.select("id"), "id", "left_semi"
        )
        return matched_rows.selectExpr("_file AS path", "month").distinct()

    def _rewrite(
        self, files: DataFrame, batch: str, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the files given as ``path, month`` with a batch of their transformed rows. Idempotent per ``batch``.

        The batch is committed with a manifest of the superseded files, which readers exclude until executors have
        moved them to ``_replaced``. If the job fails at any point, readers see either the old or the new state in full.
        """
        batch_folder = f"{self.path}/{_UPDATE}{_folder_name(batch)}"
        if not exists(self.spark, batch_folder):
            files = materialize(files.select("path", "month"), "files")
            with self._staged(
                transform(self.read_files(files).drop("month"))
            ) as staged_path:
                files.selectExpr("path AS _file").write.parquet(
                    f"{staged_path}/{_OUTDATED}/files"
                )
                move_first(self.spark, staged_path, batch_folder)
        for name, outdated_files in self._outdated_files(self.contents()).items():
            move_files(outdated_files.toDF("path"), self.path, "_replaced")
            move(
                self.spark,
                f"{self.path}/{name}/{_OUTDATED}",
                f"{self.path}/_replaced/{name}/{_OUTDATED}",
            )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        """Stage the rows as a batch in a hidden folder and yield its path. Schema changes are saved before yielding."""
        if reserved_names := {"batch", "month"} & {
            name.lower() for name in rows.columns
        }:
            raise ValueError(
                f"the store uses the column name {min(reserved_names)!r} for its folders"
            )
        names = list_names(self.spark, self.path)
        current_schema = self._columns(names)
        meta_fields = [
            column for column in rows.schema.toNullable() if column.name.startswith("_")
        ]
        new_schema = evolve_schema(
            current_schema,
            rows.drop(*(f.name for f in meta_fields)).schema,
            fixed=_FILE_SCHEMA.names,
        )
        input_columns = {name.lower() for name in rows.columns}
        rows = rows.select(
            "*",
            *(
                lit(None).alias(name)
                for name in current_schema.names
                if name.lower() not in input_columns
            ),
        )
        # Range partitioning yields few files with few feeds each, and spreads a skewed month or feed across tasks.
        rows = (
            rows.to(StructType([*new_schema, *meta_fields]))
            .selectExpr("*", MONTH)
            .orderBy("month", "table_name", "id")
        )
        with staging(self.spark, self.path) as staging_folder:
            # The underscore prefix keeps this copy hidden if it loses a commit race and is nested in the committed batch.
            staged_path = f"{staging_folder}/_{uuid.uuid4().hex}"
            rows.write.save(
                staged_path,
                self.format,
                partitionBy=self._folder_columns(names),
                **self._options,
            )
            if new_schema != current_schema:
                versions = (
                    int(re.sub(r"\D", "", name))
                    for name in names
                    if name.startswith(_COLUMNS)
                )
                write_text(self.spark, f"{staging_folder}/columns", new_schema.json())
                move(
                    self.spark,
                    f"{staging_folder}/columns",
                    f"{self.path}/{_COLUMNS}{max(versions, default=0) + 1:04d}.json",
                )
            yield staged_path

    @property
    def _options(self) -> dict[str, str]:
        return {**_FORMAT_DEFAULTS.get(self.format.lower(), {}), **self.options}

    def _columns(self, names: Iterable[str]) -> StructType:
        """Return the latest batch schema.

        Columns are only widened or appended, so older files of any format remain compatible.
        """
        schema_file = max(
            (name for name in names if name.startswith(_COLUMNS)), default=None
        )
        if schema_file is None:
            return _FILE_SCHEMA
        return StructType.fromJson(
            json.loads(read_text(self.spark, f"{self.path}/{schema_file}"))
        )

    def _folder_columns(self, names: Iterable[str]) -> list[str]:
        """Return the partition columns. All batches must share one layout, so later batches follow the first."""
        first_batch = next(
            (
                name
                for name in names
                if name.startswith(_BATCH) and not name.startswith(_UPDATE)
            ),
            None,
        )
        by_table = (
            glob_paths(self.spark, self.path, f"{first_batch}/*/table_name=*")
            if first_batch
            else self.folder_per_table
        )
        return ["month", "table_name"] if by_table else ["month"]

    def _batch_parts(self, names: Collection[str]) -> list[DataFrame]:
        """Return a single scan of the batches in ``names``, if any, with each row's ``month`` and ``_file``."""
        if not (
            batch_folders := [
                f"{self.path}/{name}" for name in names if name.startswith(_BATCH)
            ]
        ):
            return []
        outdated_files = self._outdated_files(names)
        schema = (
            StructType([*self._columns(names)])
            .add("batch", "string")
            .add("month", "string")
        )
        df = self.spark.read.load(
            batch_folders, self.format, schema, basePath=self.path, **self._options
        )
        df = df.withColumn("_file", source_path(self.spark, self.path)).drop("batch")
        return [
            reduce(
                lambda acc, files: acc.join(files, "_file", "left_anti"),
                outdated_files.values(),
                df,
            )
        ]

    def _foreign_parts(
        self, names: Collection[str], period: Period | None = None
    ) -> list[DataFrame]:
        """Return ``history`` and a scan of the external (non-batch) files, which may also be partitioned by month.

        Inferring the schema of these files requires reading their footers, so months outside ``period`` are pruned first.
        """
        dfs = [] if self.history is None else [self.history]
        excluded = {name for name in names if name.startswith(_BATCH)}
        if (
            month_folders := [name for name in names if name.startswith("month=")]
        ) and period:
            partitions = self.spark.range(1).select(
                explode(lit(month_folders)).alias("name")
            )
            excluded |= {
                row.name
                for row in partitions.filter(
                    ~period.may_touch(expr("substr(name, 7)"))
                ).collect()
            }
        if external_paths := [
            f"{self.path}/{name}"
            for name in names
            if name not in excluded and name[0] not in "_."
        ]:
            reader = self.spark.read.format(self.format).options(
                **{"mergeSchema": "true", **self._options}
            )
            load = (
                partial(reader.load, external_paths, basePath=self.path)
                if excluded
                else partial(reader.load, self.path)
            )
            inferred_fields = [
                column for column in load().schema if not column.name.startswith("_")
            ]
            fields_by_name = {
                column.name: column
                for column in (*inferred_fields, *TABLE_SCHEMAS["listings"])
            }
            df = load(schema=StructType(list(fields_by_name.values())))
            dfs.append(df.drop("month") if month_folders else df)
        return dfs

    def _in_months_of(self, rows: DataFrame) -> DataFrame:
        """Read the appended listings from the month partitions that cover the ``date`` values in ``rows``."""
        return self._in_months(rows.selectExpr(MONTH))

    def _in_months(self, months: DataFrame) -> DataFrame:
        if batch_dfs := self._batch_parts(list_names(self.spark, self.path)):
            return batch_dfs[0].filter(build_pushdown_filter(months, "month"))
        return empty_dataframe(
            self.spark,
            StructType([*_FILE_SCHEMA]).add("month", "string").add("_file", "string"),
        )

    def _outdated_files(self, names: Collection[str]) -> dict[str, DataFrame]:
        """Map each update batch in ``names`` that is pending cleanup to the ``_file`` paths it supersedes."""
        updates = {
            path.partition("/")[0]
            for path in glob_paths(self.spark, self.path, f"{_UPDATE}*/{_OUTDATED}")
        }
        reader = self.spark.read.schema("_file string")
        return {
            name: reader.parquet(f"{self.path}/{name}/{_OUTDATED}/files")
            for name in updates.intersection(names)
        }

    def _batch_totals(self, names: Collection[str]) -> DataFrame:
        """Return partial ``feed, stored_rows, max_date`` aggregates for the batches in ``names``."""
        if not (batches := [name for name in names if name.startswith(_BATCH)]):
            return empty_dataframe(self.spark, FEED_TOTALS_SCHEMA)
        if self.format.lower() == "parquet" and not self._outdated_files(batches):
            return read_row_group_totals(
                list_files(self.spark, self.path, batches), self.path
            )
        return latest_dates(*self._batch_parts(names))


@dataclass(frozen=True)
class ConnectorStore:
    """Store backed by existing tables accessed through any Spark connector, such as Cassandra's.

    ``tables`` maps each feed's table name to its connector options. Each table needs at least the nine listing
    columns. Make ``id`` the primary key of a database table, so that a retried task upserts its rows.
    """

    spark: SparkSession
    format: str
    tables: Mapping[str, Mapping[str, str]]
    tables_at_once: int = 8

    feed_key: ClassVar[str] = "table_name"

    @property
    def address(self) -> str:
        return json.dumps([self.format, self.tables], sort_keys=True, default=dict)

    def read(self, period: Period | None = None) -> DataFrame:
        """Read the union of all tables, with the table name as ``feed``. Missing columns are filled with null."""
        return self._union(self.tables, period)

    def read_table(self, name: str, period: Period | None = None) -> DataFrame:
        return self._scan(name, period).select(*LISTING_COLUMNS)

    def summary(self, name: str) -> DataFrame:
        """Return a table's ``stored_rows`` and ``max_date`` as an aggregate Spark can push down to the connector."""
        return self._scan(name).selectExpr(
            "count(*) AS stored_rows", "max(date) AS max_date"
        )

    def latest_dates(self) -> DataFrame:
        summaries = self._for_each(
            list(self.tables), lambda name: (name, *self.summary(name).first())
        )
        return self.spark.createDataFrame(summaries, FEED_TOTALS_SCHEMA).filter(
            "stored_rows > 0"
        )

    def has_table(self, name: Column) -> Column:
        return name.isin(*self.tables)

    def dated_feeds(self, feeds: DataFrame) -> DataFrame:
        names = self._tables_in(feeds)
        undated_flags = self._for_each(
            names,
            lambda name: self.read_table(name).filter("date IS NOT NULL").isEmpty(),
        )
        return feeds.filter(
            col("table_name").isin(
                [name for name, undated in zip(names, undated_flags) if not undated]
            )
        )

    def append(self, rows: DataFrame, batch: str = "", resumed: bool = False) -> None:
        names = self._tables_in(rows)
        if resumed and names:
            rows = _materialize_new_rows(self._union(names), rows)
        # Each table is written by a separate job. Sort by table so that the data is read roughly once in total.
        rows = materialize(
            rows.hint("rebalance", "table_name").sortWithinPartitions("table_name"),
            "by_table",
        )

        def append_table(name: str) -> None:
            listings = rows.filter(col("table_name") == name).select(*LISTING_COLUMNS)
            listings.write.save(format=self.format, mode="append", **self.tables[name])

        self._for_each(names, append_table)

    def _scan(self, name: str, period: Period | None = None) -> DataFrame:
        df = self.spark.read.load(format=self.format, **self.tables[name])
        return df.filter(period.holds(col("date"))) if period else df

    def _union(self, names: Iterable[str], period: Period | None = None) -> DataFrame:
        tables = (
            self._scan(name, period).withColumn("feed", lit(name)) for name in names
        )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)

    def _tables_in(self, rows: DataFrame) -> list[str]:
        """Return the distinct table names in ``rows``, raising on unknown ones. A load accesses only these tables."""
        names = [
            name
            for (name,) in rows.select("table_name")
            .distinct()
            .limit(len(self.tables) + 1)
            .collect()
        ]
        if unknown_tables := set(names) - self.tables.keys():
            raise ValueError(f"the store has no table named {min(unknown_tables)!r}")
        return names

    def _for_each[T](self, names: list[str], action: Callable[[str], T]) -> list[T]:
        with ThreadPoolExecutor(self.tables_at_once) as pool:
            return list(pool.map(action, names))
