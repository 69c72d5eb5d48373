"""Helpers for applying NumPy and Arrow kernels to a text column in slices of bounded size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 2 * 2**20

Kernel = Callable[[pa.Array], pa.Array]


def limit_arrow_batch_size() -> None:
    """Limit Arrow batches to roughly one slice, unless the session already configures a limit.

    With Spark's 64 MB default, the JVM and the Python worker hold several copies of each large batch off-heap.
    """
    conf = SparkSession.active().conf
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if conf.get(key, None) is None:
        # Leave headroom: Spark closes a batch only after adding the row that exceeds the limit.
        conf.set(key, SLICE_BYTES * 7 // 8)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def apply_scalar_kernel(text: Column | str, kernel: Kernel, return_type: str) -> Column:
    """Apply ``kernel`` as a scalar Arrow UDF, for small per-row results. These UDFs share one Python worker."""

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_slices(texts)]
        )

    limit_arrow_batch_size()
    return process_batch(sanitize_text(text))


def apply_iterator_kernel(
    text: Column | str, kernel: Kernel, return_type: str
) -> Column:
    """Apply ``kernel`` as an iterator Arrow UDF, yielding per slice because the output is as large as the input."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(kernel, iter_slices(texts))

    limit_arrow_batch_size()
    return process_batches(sanitize_text(text))


def broadcast_lazy_singleton[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter that lazily creates one instance per worker, shared by its tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_instance() -> T:
        cache = broadcast.value
        if "result" not in cache:
            cache["result"] = cloudpickle.loads(cache["recipe"])()
        return cache["result"]

    return get_instance


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes`` without splitting a text; a larger text gets its own slice."""
    _, offsets = to_flat_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:stop]
        # Workers are reused across tasks and would otherwise retain the peak memory allocated by any operator.
        pa.default_memory_pool().release_unused()
        start = stop


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets that delimit its values."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data_buffer = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    offsets = np.frombuffer(offset_buffer, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_flat_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType
) -> pa.Array:
    """Build a string or binary array from ``data`` and ``offsets``. Inverse of ``to_flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def concat_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets into a single list."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[offsets])


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
