"""Runner for streams whose micro-batches update versioned tables.

No stream sets a watermark, because crawlers deliver pages days late and those must still be processed. Each batch
commits with its batch ID as the table version, based on the table's state before that version. Replays after a
restart are therefore idempotent: they skip the tables already committed and update the rest.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from estateflow.operators.joins import build_pushdown_filter
from estateflow.session import default_settings
from estateflow.sources.files import listing_settings
from estateflow.sources.versioned import VersionedTable
from estateflow.workspace import materialize, new_folder, short_lived_tables

# State is never evicted without a watermark, so keep it off the heap in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass
class MicroBatch:
    """A micro-batch whose rows are materialized so that they can be read multiple times."""

    number: int
    rows: DataFrame

    def before(self, table: VersionedTable) -> DataFrame:
        """Read the table as it was before this batch."""
        return table.read(before=self.number)

    def same_runs(self, table: VersionedTable) -> DataFrame:
        """Like ``before``, but filtered to this batch's run date range so that older files are skipped."""
        return self.before(table).filter(self._run_dates if self.number else "true")

    def same_feeds(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to a superset of this batch's feeds. Enables data skipping when it is sorted by feed."""
        return df.filter(self._feeds)

    @cached_property
    def _feeds(self) -> Column:
        return build_pushdown_filter(self.rows, "feed")

    @cached_property
    def _run_dates(self) -> str:
        min_date, max_date = self.rows.selectExpr(
            "min(run_date)", "max(run_date)"
        ).first()
        return (
            f"run_date BETWEEN DATE '{min_date}' AND DATE '{max_date}'"
            if min_date
            else "false"
        )


class TableStream:
    """Base class for streams that maintain ``self.result``. Tables and the checkpoint are stored in ``folder``.

    Subclasses must implement ``update``. They may also override ``transform``, which can use stateful operators
    and emits the changed rows, and ``reduce``, which shrinks a batch before it is materialized.
    """

    result: VersionedTable

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_folder(spark, "stream")

    @property
    def progress_dir(self) -> str:
        return f"{self.result.path}_progress"

    def table(
        self,
        name: str,
        schema: str,
        keys: tuple[str, ...] = (),
        order: tuple[str, ...] = (),
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", StructType.fromDDL(schema), keys, order
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def reduce(self, df: DataFrame) -> DataFrame:
        return df

    def update(self, batch: MicroBatch) -> None:
        raise NotImplementedError

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the query, or resume from its checkpoint, with a trigger such as ``processingTime="1 minute"``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_tables(self.spark):
                # Read back in the main session: the stream's own session disables AQE, and with it skew join handling.
                self.update(
                    MicroBatch(
                        batch_id,
                        materialize(self.reduce(batch_df), "batch", self.spark),
                    )
                )

        writer = (
            self.transform(stream)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with default_settings(self.spark, _STATE_SETTINGS):
            return writer.start(
                outputMode="update", checkpointLocation=self.progress_dir
            )

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop the query, and return the result table."""
        with default_settings(self.spark, listing_settings(self.spark)):
            self.start(stream, availableNow=True).awaitTermination()
        return self.result.read()
