"""Compute each feed's row count and latest date from Parquet footer statistics.

Spark pushes an aggregate down to these statistics only when grouping by partition columns, and there are too many
feeds to partition by feed. However, in files sorted by feed, a large feed fills entire row groups, whose totals can
be read from the footer alone.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from estateflow.schemas import FEED_TOTALS_SCHEMA
from estateflow.sources.files import arrow_uri

_TOTALS_ARROW_SCHEMA = to_arrow_schema(FEED_TOTALS_SCHEMA)
_ROWS_PER_BATCH = 2**15
_BUFFER_BYTES = 2**20


def read_row_group_totals(files: DataFrame, root: str) -> DataFrame:
    """Return partial ``feed, stored_rows, max_date`` aggregates for files whose ``path`` is relative to ``root``."""
    uri = arrow_uri(files.sparkSession, root)

    def aggregate_row_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                with pq.ParquetFile(
                    f"{base_path}/{path}",
                    filesystem=filesystem,
                    buffer_size=_BUFFER_BYTES,
                ) as file:
                    for row_group_index in range(file.num_row_groups):
                        footer_totals = _totals_from_statistics(
                            file.metadata.row_group(row_group_index)
                        )
                        yield from (
                            footer_totals.to_batches()
                            if footer_totals
                            else _totals_from_scan(file, row_group_index)
                        )

    return files.select("path").mapInArrow(aggregate_row_groups, FEED_TOTALS_SCHEMA)


def _totals_from_statistics(row_group: pq.RowGroupMetaData) -> pa.Table | None:
    """Return a single-feed row group's totals from its statistics, or None if the row group must be scanned."""
    stats = {
        column.path_in_schema: column.statistics
        for column in map(row_group.column, range(row_group.num_columns))
    }
    feed_stats = stats["feed"]
    date_stats = stats["date"]
    is_single_feed = (
        feed_stats
        and feed_stats.has_min_max
        and feed_stats.min_raw == feed_stats.max_raw
        and feed_stats.null_count == 0
    )
    if (
        is_single_feed
        and date_stats
        and (date_stats.has_min_max or date_stats.null_count == row_group.num_rows)
    ):
        return pa.table(
            [[feed_stats.min], [row_group.num_rows], [date_stats.max_raw]],
            schema=_TOTALS_ARROW_SCHEMA,
        )
    return None


def _totals_from_scan(
    file: pq.ParquetFile, row_group_index: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate a row group one batch at a time, since feed names take far more space in memory than on disk."""
    for batch in file.iter_batches(
        _ROWS_PER_BATCH, [row_group_index], ["feed", "date"], use_threads=False
    ):
        totals = (
            pa.table(batch)
            .group_by("feed", use_threads=False)
            .aggregate([([], "count_all"), ("date", "max")])
        )
        yield from pa.table(
            totals.select(["feed", "count_all", "date_max"]).columns,
            schema=_TOTALS_ARROW_SCHEMA,
        ).to_batches()
