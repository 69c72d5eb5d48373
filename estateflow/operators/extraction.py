"""Extraction of records from a table of HTML documents.

Documents are parsed in Arrow batches during the scan stage, and only the extracted values are passed downstream.
The ``html`` column, by far the largest, is never shuffled.
"""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from estateflow.operators.markup import Field, RecordReader, Selector
from estateflow.session import limit_arrow_batches

# As Python objects, records can use far more memory than their source HTML, so they are emitted in small batches.
SLICE_BYTES = 2**19


def _iter_page_slices(pages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of whole pages, ending each slice once its HTML reaches ``SLICE_BYTES``."""
    start = num_bytes = 0
    for stop, length in enumerate(pc.binary_length(pages["html"]).to_pylist(), 1):
        num_bytes += length or 0
        if num_bytes >= SLICE_BYTES or stop == len(pages):
            yield pages[start:stop]
            start, num_bytes = stop, 0


def read_documents(
    pages: DataFrame,
    reader_factory: Callable[[], Callable[[str], list[Any]]],
    record_type: DataType,
) -> DataFrame:
    """Replace ``html`` with ``records``, the array that a reader parses from it. Null HTML gives a null array."""
    passthrough_fields = [field for field in pages.schema if field.name != "html"]
    passthrough_cols = [field.name for field in passthrough_fields]
    records_type = ArrayType(record_type)
    arrow_type = to_arrow_type(records_type)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = reader_factory()
        for batch in chain.from_iterable(map(_iter_page_slices, batches)):
            records = [
                reader(html.as_py()) if html.is_valid else None
                for html in batch["html"]
            ]
            yield batch.select(passthrough_cols).append_column(
                "records", pa.array(records, arrow_type)
            )

    limit_arrow_batches(pages.sparkSession)
    return pages.mapInArrow(
        parse_batches,
        StructType([*passthrough_fields, StructField("records", records_type)]),
    )


def find_records(
    pages: DataFrame, selector: Selector, fields: Mapping[str, Field]
) -> DataFrame:
    """Return one row per page, with ``records`` holding a struct of ``fields`` for each match of ``selector``."""
    record_type = StructType([StructField(name, StringType()) for name in fields])
    return read_documents(
        pages, partial(RecordReader, selector, list(fields.values())), record_type
    )


def explode_records(pages: DataFrame, position_col: str) -> DataFrame:
    """Explode ``records`` into rows, with the fields as columns and the zero-based index in ``position_col``."""
    exploded = pages.selectExpr(
        "* EXCEPT (records)", f"posexplode(records) AS ({position_col}, record)"
    )
    return exploded.selectExpr("* EXCEPT (record)", "record.*")


def extract_records(
    pages: DataFrame, selector: Selector, fields: Mapping[str, Field]
) -> DataFrame:
    """Return one row per match of ``selector``, with the page's non-HTML columns, ``record_pos`` and ``fields``."""
    return explode_records(find_records(pages, selector, fields), "record_pos")
