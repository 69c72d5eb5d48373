"""Load targets and the write-ahead journal that keeps their outputs consistent.

The quarantine, snapshots and store cannot be updated atomically. A job therefore first writes all of its planned
changes, including random ids, to a journal entry, and then applies that entry idempotently to each output. Every job
starts by recovering any entry that an earlier job left unfinished. The journal's path is derived from the store, so
a restarted job finds it without extra configuration and reads the snapshot directory from it.

Commits use optimistic concurrency control: an entry commits by claiming the slot after the last entry its job saw.
When jobs overlap, e.g. when a scheduler retries a call that is still running, only one commits; the other changes no
output.

An entry's row data is cleaned up after it has been applied. Only metadata is retained, under ``days/<run_date>``: how
each run was loaded, and the lineage from each id to its card and capture, without any card text.
"""

import datetime
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, first, lit
from pyspark.sql.types import StructType

from estateflow.operators.joins import skew_safe_join
from estateflow.operators.listings import merge_latest_dates
from estateflow.operators.ordering import first_per_group
from estateflow.schemas import (
    CARD_FIELDS,
    CARD_KEY,
    FEED_TOTALS_SCHEMA,
    RUN_KEY,
    SNAPSHOT_RECORD_SCHEMA,
    TEXT_COLUMNS,
    empty_dataframe,
)
from estateflow.sources.filesystem import (
    find_stale_staging_folders,
    claim,
    get_claim_owner,
    exists,
    hadoop_path,
    mark,
    glob_paths,
    move_first,
    list_numbered_folders,
    read_text,
    replacing,
    staging,
    write_text,
)
from estateflow.sources.snapshots import write_snapshots
from estateflow.sources.stores import FileStore, ListingStore
from estateflow.sources.versioned import VersionedTable
from estateflow.workspace import (
    register_for_cleanup,
    get_owner_folder,
    new_folder,
    short_lived_tables,
)

LOAD = "load"
RELEASE = "release"
MEND = "mend"
RELOAD = "reload"
COMPACT = "compact"
BACKFILL, RESTORE = "backfill", "restore"
# Number of days after a run during which late pages can still be loaded and its listings repaired.
RETENTION_DAYS = 90

_NEXT = "_NEXT"
_DONE = "_DONE"
_SNAPSHOTS = "_SNAPSHOTS"
# For each append-only entry kind: the table that holds the new listings and the predicate that selects them.
_ADDED_ROW_SOURCES = {
    LOAD: ("cards", "outcome = 'kept'"),
    RELEASE: ("cards", "status = 'released'"),
    BACKFILL: ("listings", "true"),
    RESTORE: ("listings", "true"),
}
_CARD_KEY_SCHEMA = "feed string, run_date date, page_num int, card_pos int"
_QUARANTINE_SCHEMA = f"""
    {_CARD_KEY_SCHEMA}, {", ".join(f"{name} string" for name in CARD_FIELDS)}, fetched_at timestamp_ntz, capture_id bigint,
    table_name string, is_initial boolean, is_before_stop boolean, reject_reason string,
    status string, address string, date date, id string
"""
_ENTRY_SCHEMAS = {
    "runs": "feed string, run_date date, mode string, is_initial boolean, card_rows bigint, captures decimal(38)",
    "origins": f"{_CARD_KEY_SCHEMA}, capture_id bigint, outcome string, id string, date date",
}


class ConcurrentModificationError(RuntimeError):
    """Another job modified the target before this one could commit. Retry to complete any remaining work."""


@dataclass(frozen=True)
class LoadTarget:
    """The outputs of a load. Snapshots guard against duplicate loads, so each store needs its own snapshot directory."""

    store: ListingStore
    snapshot_dir: str

    @property
    def work_dir(self) -> str:
        """The directory for the journal, quarantine and logs: under a ``FileStore``, otherwise under ``snapshot_dir``."""
        return f"{self.store.path if isinstance(self.store, FileStore) else self.snapshot_dir}/_loads"

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        folder: str | None,
        history: DataFrame | None = None,
        store: ListingStore | None = None,
        snapshot_dir: str | None = None,
    ) -> "LoadTarget":
        """Build a target whose store and snapshots default to ``folder``. ``history`` seeds the default store.

        If ``folder`` is None, it is derived from the other arguments, so the same call always resolves to the same
        target. A new workspace folder is used only if no location is given. If the folder has no snapshots, a
        ``FileStore`` reuses the snapshot directory of its last load.
        """
        if folder is None and isinstance(store, FileStore):
            folder = f"{store.path}/_loads"
        elif folder is None and snapshot_dir:
            folder = f"{snapshot_dir}/_loads"
        elif folder is None:
            folder = (
                get_owner_folder(spark, "load", store.address)
                if store
                else new_folder(spark, "load")
            )
        store = store or FileStore(spark, f"{folder}/store", history=history)
        target = cls(store, snapshot_dir or f"{folder}/snapshots")
        if snapshot_dir or exists(spark, target.snapshot_dir):
            return target
        return cls(
            store, Journal(spark, target).last_snapshot_dir() or target.snapshot_dir
        )


@dataclass(frozen=True)
class JournalEntry:
    """A journal entry, stored as a folder of tables named ``<number>-<kind>-<attempt>``."""

    spark: SparkSession
    parent: str
    name: str
    _schemas: dict[str, StructType] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        return f"{self.parent}/{self.name}"

    @property
    def tables(self) -> str:
        return f"{self.folder}/tables"

    @property
    def number(self) -> int:
        return int(self.name.split("-")[0])

    @property
    def kind(self) -> str:
        return self.name.split("-")[1]

    def has(self, marker: str) -> bool:
        return exists(self.spark, f"{self.folder}/{marker}")

    def record(self, table: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{self.tables}/{table}")
        self._schemas[table] = rows.schema
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.load(
            f"{self.tables}/{table}", "parquet", self._schemas.get(table)
        )


class Journal:
    """A single job's view of a target's journal. The constructor is read-only; jobs that write use ``open``."""

    def __init__(self, spark: SparkSession, target: LoadTarget) -> None:
        self.spark, self.target = spark, target
        self.quarantine = self._table("quarantine", _QUARANTINE_SCHEMA, CARD_KEY)
        self.change_log = self._table(
            "change_log",
            f"id string, {_CARD_KEY_SCHEMA}, field string, new_value string",
        )
        self.reload_log = self._table(
            "reload_log",
            f"{_CARD_KEY_SCHEMA}, change string, {SNAPSHOT_RECORD_SCHEMA.toDDL()}",
        )
        self._folder = f"{target.work_dir}/journal"
        self._days = f"{target.work_dir}/days"
        self._entries = [
            JournalEntry(spark, self._folder, name)
            for name in list_numbered_folders(spark, self._folder)
        ]
        self._own: list[JournalEntry] = []
        self._delivered: list[JournalEntry] = []
        self._last = next((entry for entry in self._entries if entry.has(_DONE)), None)
        while name := get_claim_owner(spark, self._next_place):
            self._last = JournalEntry(spark, self._folder, name)

    @classmethod
    @contextmanager
    def open(cls, spark: SparkSession, target: LoadTarget) -> Iterator["Journal"]:
        """Open the target's journal, first recovering the last entry if its job was interrupted.

        Tables of entries created and applied inside the block are cleaned up along with the workspace tables.
        """
        journal = cls(spark, target)
        with short_lived_tables(spark):
            if pending_entry := journal.unfinished():
                journal._deliver(pending_entry, resumed=True)
            yield journal
        for entry in journal._own:
            register_for_cleanup(spark, entry.tables)

    def unfinished(self) -> JournalEntry | None:
        return self._last if self._last and not self._last.has(_DONE) else None

    def coming(self) -> DataFrame | None:
        """Return the listings that an interrupted job has yet to append, or None if there is no such job."""
        if (entry := self.unfinished()) is None or entry.kind not in _ADDED_ROW_SOURCES:
            return None
        table, is_added = _ADDED_ROW_SOURCES[entry.kind]
        return entry.read(table).filter(is_added)

    def last_snapshot_dir(self) -> str | None:
        """Return the snapshot directory recorded by the latest load, even if that load did not finish."""
        entry = next((entry for entry in self._entries if entry.has(_SNAPSHOTS)), None)
        return entry and read_text(self.spark, f"{entry.folder}/{_SNAPSHOTS}")

    def new_entry(self, kind: str) -> JournalEntry:
        number = max(
            (entry.number + 1 for entry in (*self._entries[:1], self._last) if entry),
            default=0,
        )
        self._own.append(
            JournalEntry(
                self.spark, self._folder, f"{number:08d}-{kind}-{uuid.uuid4().hex}"
            )
        )
        self._entries.insert(0, self._own[-1])
        return self._own[-1]

    def commit(self, entry: JournalEntry) -> None:
        """Commit an entry and apply its changes to the outputs."""
        if entry.kind in (LOAD, RELOAD):
            snapshot_path = hadoop_path(self.spark, self.target.snapshot_dir)[
                1
            ].toString()
            write_text(self.spark, f"{entry.folder}/{_SNAPSHOTS}", snapshot_path)
        if not claim(self.spark, self._next_place, entry.name):
            register_for_cleanup(self.spark, entry.tables)
            raise ConcurrentModificationError(
                f"another job has written to {self._folder} since this one began; call it again"
            )
        self._last = entry
        self._deliver(entry, resumed=False)

    def append(self, kind: str, listings: DataFrame) -> None:
        """Append listings to the store as one entry, without a snapshot. Rows whose table is missing are skipped."""
        entry = self.new_entry(kind)
        entry.record(
            "listings", listings.filter(self.target.store.has_table(col("table_name")))
        )
        self.commit(entry)

    def appended(self, kind: str) -> DataFrame | None:
        """Like ``delivered``, but return the listings that those entries appended to the store."""
        table, is_added = _ADDED_ROW_SOURCES[kind]
        return (
            None
            if (rows := self.delivered(kind, table)) is None
            else rows.filter(is_added)
        )

    def delivered(self, kind: str, table: str) -> DataFrame | None:
        """Read ``table`` from all entries of ``kind`` that this job applied or recovered; None if there are none."""
        if not (entries := [entry for entry in self._delivered if entry.kind == kind]):
            return None
        reader = self.spark.read.schema(entries[-1].read(table).schema)
        return reader.parquet(*(f"{entry.tables}/{table}" for entry in entries))

    def days(self) -> list[datetime.date]:
        """Return the loaded run dates whose metadata is still retained, in ascending order."""
        return [
            datetime.date.fromisoformat(name)
            for name in glob_paths(self.spark, self._days, "????-??-??")
        ]

    def runs(self, days: Sequence[datetime.date]) -> DataFrame:
        """Return each run's latest load metadata and ``entry`` number, reading only the partitions for ``days``."""
        return first_per_group(self._filed("runs", days), RUN_KEY, ["entry DESC"])

    def origins(self, days: Sequence[datetime.date]) -> DataFrame:
        """Return the lineage (capture, ``id`` and ``date``) of each 'kept' or 'rejected' card of ``runs``."""
        return skew_safe_join(
            self._filed("origins", days),
            self.runs(days).select(*RUN_KEY, "entry"),
            [*RUN_KEY, "entry"],
        )

    def totals(self) -> DataFrame:
        """Return the store's ``latest_dates``. For a ``FileStore`` they are cached, so only new batches are read."""
        store = self.target.store
        totals_dir = f"{self.target.work_dir}/totals"
        if not isinstance(store, FileStore):
            return store.latest_dates()
        contents = store.contents()
        reader = self.spark.read.schema(
            f"{FEED_TOTALS_SCHEMA.toDDL()}, is_appended boolean"
        )
        cached_contents = (
            json.loads(read_text(self.spark, f"{totals_dir}/_counted"))
            if exists(self.spark, totals_dir)
            else None
        )
        if cached_contents != contents:
            partial_totals = (
                store.tallies()
                if cached_contents is None
                else store.tallies(reader.parquet(totals_dir), cached_contents)
            )
            with replacing(self.spark, self.target.work_dir, "totals") as staging_dir:
                merge_latest_dates(partial_totals, "is_appended").write.parquet(
                    staging_dir
                )
                write_text(self.spark, f"{staging_dir}/_counted", json.dumps(contents))
        return merge_latest_dates(reader.parquet(totals_dir))

    def dated_feeds(self, feeds: DataFrame) -> DataFrame:
        """Return each ``feed`` whose table has a non-null date, covering at least the given ``(feed, table_name)`` rows."""
        if isinstance(self.target.store, FileStore):
            return self.totals().filter("max_date IS NOT NULL").select("feed")
        return (
            self.target.store.dated_feeds(feeds.select("feed", "table_name").distinct())
            .select("feed")
            .distinct()
        )

    def expired(
        self, today: datetime.date | None = None, retention_days: int = RETENTION_DAYS
    ) -> list[str]:
        """List the folders that are safe to delete. The caller is responsible for deleting them.

        These are date partitions past retention, superseded totals, snapshots and listings, and files orphaned by
        killed jobs. Once a run's partition is deleted, repairs skip the run, but loads still reject it and it stays
        in the ledger.
        """
        work_dir = self.target.work_dir
        cutoff_date = (today or datetime.date.today()) - datetime.timedelta(
            retention_days
        )
        # Anything newer than the last completed entry may be in use.
        last_completed = next(
            (entry.name for entry in self._entries if entry.has(_DONE)), ""
        )
        day_paths = [
            path
            for path in glob_paths(self.spark, work_dir, "days/*")
            if path < f"days/{cutoff_date}"
        ]
        table_paths = [
            path
            for path in glob_paths(self.spark, work_dir, "journal/*/tables")
            if path.split("/")[1] <= last_completed
        ]
        folders = [f"{work_dir}/{path}" for path in (*day_paths, *table_paths)]
        for parent in [
            work_dir,
            *(
                [self.target.store.path]
                if isinstance(self.target.store, FileStore)
                else []
            ),
        ]:
            replaced_paths = (
                []
                if self.unfinished()
                else glob_paths(self.spark, parent, "_replaced/*")
            )
            folders += [
                *(f"{parent}/{path}" for path in replaced_paths),
                *find_stale_staging_folders(self.spark, parent, cutoff_date),
            ]
        return folders

    @property
    def _next_place(self) -> str:
        return f"{self._last.folder if self._last else self._folder}/{_NEXT}"

    def _deliver(self, entry: JournalEntry, resumed: bool) -> None:
        handlers = {
            LOAD: self._load,
            RELEASE: self._release,
            MEND: self._mend,
            RELOAD: self._reload,
            COMPACT: self._compact,
            BACKFILL: self._append,
            RESTORE: self._append,
        }
        handlers[entry.kind](entry, resumed)
        mark(self.spark, entry.folder, _DONE)
        self._delivered.append(entry)

    def _load(self, entry: JournalEntry, resumed: bool) -> None:
        """Apply a load entry. Snapshots are written before the append because they guard against duplicate loads."""
        runs = entry.read("runs").filter("NOT is_refused")
        cards = entry.read("cards")
        rejected_cards = cards.filter("outcome = 'rejected'")
        accepted_cards = cards.filter("outcome = 'kept'")
        with _run_in_background(
            lambda: self.quarantine.merge(
                entry.number, rejected_cards.withColumn("status", lit("quarantined"))
            ),
            lambda: self._file(entry, "runs", runs),
            lambda: self._file(entry, "origins", cards),
        ):
            write_snapshots(accepted_cards, runs, self.target.snapshot_dir)
            self.target.store.append(accepted_cards, entry.name, resumed)

    def _append(self, entry: JournalEntry, resumed: bool) -> None:
        self.target.store.append(entry.read("listings"), entry.name, resumed)

    def _release(self, entry: JournalEntry, resumed: bool) -> None:
        cards = entry.read("cards")
        self.target.store.append(
            cards.filter("status = 'released'").fillna("", TEXT_COLUMNS),
            entry.name,
            resumed,
        )
        self.quarantine.upsert(entry.number, cards)

    def _mend(self, entry: JournalEntry, resumed: bool) -> None:
        changes = entry.read("changes")
        updates = (
            changes.groupBy("id", "date")
            .pivot("field", list(TEXT_COLUMNS))
            .agg(first("new_value"))
        )
        self.target.store.update(updates, entry.name)
        self.change_log.merge(entry.number, changes)

    def _reload(self, entry: JournalEntry, resumed: bool) -> None:
        runs = entry.read("runs")
        card_diff = entry.read("places")
        rejected_cards = entry.read("quarantine")
        changes = card_diff.filter("change IS NOT NULL")
        accepted_cards = card_diff.filter("change IS DISTINCT FROM 'removed'")
        unreleased_cards = rejected_cards.filter("status <> 'released'").withColumn(
            "outcome", lit("rejected")
        )
        cards = accepted_cards.withColumn("outcome", lit("kept")).unionByName(
            unreleased_cards, allowMissingColumns=True
        )
        previous_quarantine = skew_safe_join(
            self.quarantine.read(), runs.select(*RUN_KEY), RUN_KEY, "left_semi"
        )
        changed_runs = (
            changes.select(*RUN_KEY)
            .union(runs.filter("is_new").select(*RUN_KEY))
            .distinct()
        )
        pages = card_diff.unionByName(
            runs.withColumn("page_num", lit(0)), allowMissingColumns=True
        )
        with _run_in_background(
            lambda: self.quarantine.merge(
                entry.number, rejected_cards, previous_quarantine
            ),
            lambda: self.reload_log.merge(entry.number, changes),
            lambda: self._file(entry, "runs", runs),
            lambda: self._file(entry, "origins", cards),
        ):
            listings, pages = (
                skew_safe_join(df, changed_runs, RUN_KEY, "left_semi")
                for df in (accepted_cards, pages)
            )
            write_snapshots(
                listings,
                pages,
                self.target.snapshot_dir,
                f"{self.target.work_dir}/_replaced/{entry.name}",
            )
            stale_keys = changes.filter("change <> 'added'").selectExpr(
                "id", "stored_date AS date"
            )
            if not changes.isEmpty():
                self.target.store.exchange(
                    stale_keys, changes.filter("change <> 'removed'"), entry.name
                )

    def _compact(self, entry: JournalEntry, resumed: bool) -> None:
        self.target.store.merge(entry.read("files"), entry.name)

    def _file(self, entry: JournalEntry, table: str, rows: DataFrame) -> None:
        """Write an entry's metadata partitioned by run date, skipping partitions that an earlier attempt wrote."""
        columns = StructType.fromDDL(_ENTRY_SCHEMAS[table]).names
        rows = rows.selectExpr(
            *columns, f"{entry.number}L AS entry", "string(run_date) AS day"
        )
        with staging(self.spark, self.target.work_dir) as staging_dir:
            rows.write.parquet(staging_dir, partitionBy="day")
            for partition in glob_paths(self.spark, staging_dir, "day=*"):
                destination = f"{self._days}/{partition.removeprefix('day=')}/{table}/{entry.name}"
                move_first(self.spark, f"{staging_dir}/{partition}", destination)

    def _filed(self, table: str, days: Sequence[datetime.date]) -> DataFrame:
        schema = StructType.fromDDL(f"{_ENTRY_SCHEMAS[table]}, entry bigint")
        if folders := [
            folder
            for day in days
            if exists(self.spark, folder := f"{self._days}/{day}/{table}")
        ]:
            return self.spark.read.schema(schema).parquet(
                *folders, recursiveFileLookup=True
            )
        return empty_dataframe(self.spark, schema)

    def _table(
        self, name: str, schema: str, keys: tuple[str, ...] = ()
    ) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.target.work_dir}/{name}",
            StructType.fromDDL(schema),
            keys,
        )


@contextmanager
def _run_in_background(*steps: Callable[[], None]) -> Iterator[None]:
    """Run small steps in background threads during the block. Wait for all of them on exit, even if it raises."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        yield
    for future in futures:
        future.result()
