"""Native column expressions for spans: arrays of structs with ``kind``, ``start`` and ``end``.

Offsets are zero-based and measured in code points, and ``end`` is exclusive.

Nested lambdas here never capture a variable from an enclosing lambda, because Spark cannot plan a Python UDF whose
argument does so. Any value an inner lambda needs is zipped with its array instead.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine``, in O(log n) passes."""

    def scan_step(acc: Column, step: Column) -> Column:
        padding = array_repeat(lit(None), call_function("shiftleft", lit(1), step))
        shifted = F.slice(concat(padding, acc), 1, size(acc))
        return zip_with(
            shifted,
            acc,
            lambda previous, current: coalesce(combine(previous, current), current),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(initial) + 1).cast("int")), initial, scan_step
        )

    return let(values, scan)


def filter_spans_by_kind(spans: Column | str, kinds: Iterable[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def listing(spans: Column | str) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans share the first span's placeholder. Text with no spans, including null, is returned unchanged.
    """

    def apply_redactions(unsorted_spans: Column) -> Column:
        sorted_spans = sort_array(
            transform(
                unsorted_spans,
                lambda span: struct(span["start"], span["end"], span["kind"]),
            )
        )
        return when(
            size(unsorted_spans) > 0,
            let(sorted_spans, lambda spans: _replace(text, spans)),
        ).otherwise(text)

    return let(spans, apply_redactions)


def _replace(text: Column, sorted_spans: Column) -> Column:
    """Replace sorted spans, slicing as UTF-32 for constant-time indexing. Each UTF-8 slice would scan from the start."""
    segment_starts = concat(array(lit(0)), prefix_scan(sorted_spans["end"], greatest))
    # The last segment has no span. All segments share the encoded text; it is not copied.
    segments = zip_with(
        segment_starts,
        sorted_spans,
        lambda begin, span: struct(begin.alias("begin"), span.alias("span")),
    )
    utf32_texts = array_repeat(
        encode(make_valid_utf8(text), "UTF-32"), size(sorted_spans) + 1
    )
    return array_join(zip_with(utf32_texts, segments, _redact_segment), "")


def _redact_segment(wide: Column, piece: Column) -> Column:
    """Return the text from ``begin`` up to ``span`` plus its placeholder, or null if an earlier span overlaps it."""
    begin, span = piece["begin"], piece["span"]
    end_byte = coalesce(4 * span["start"], length(wide))
    # The decoder strips a leading byte order mark, so prepend one to preserve any BOM in the text itself.
    unredacted = decode(
        concat(lit(BOM_UTF32_BE), substring(wide, 4 * begin + 1, end_byte - 4 * begin)),
        "UTF-32",
    )
    return when(
        end_byte >= 4 * begin,
        concat_ws("", unredacted, concat(lit("<"), upper(span["kind"]), lit(">"))),
    )
