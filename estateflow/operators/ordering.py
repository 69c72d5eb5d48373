"""Window operations on groups that may be too large for one task.

Sort orders are SQL fragments such as ``"date DESC"``. ``with_row_number`` and ``with_lag_and_lead`` split each
group into *blocks*: contiguous ranges, identified by the leading sort columns, that are known to be of modest
size. Windows run within blocks and over one summary row per block, never over an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def over(keys: Sequence[str], order_by: Sequence[str]) -> str:
    """Build a SQL window clause partitioned by ``keys`` and sorted by ``order_by``."""
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit to each input partition before the shuffle, so a skewed group sends at most
    ``limit`` rows per partition to its task.
    """
    return df.selectExpr(
        "*", f"row_number() {over(keys, order_by)} AS {rank_col}"
    ).filter(f"{rank_col} <= {limit}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group, limiting rows before the shuffle as in ``top_per_group``."""
    return top_per_group(df, keys, order_by, 1, "_place").drop("_place")


def _with_block_column(
    df: DataFrame, keys: Sequence[str], block_order: Sequence[str]
) -> tuple[DataFrame, str]:
    """Return ``df`` with a ``_block`` key column, and the window clause that spans a group's blocks."""
    columns = [*keys, *(sort_expr.split()[0] for sort_expr in block_order)]
    group_window = over(
        [f"_block.{key}" for key in keys],
        [f"_block.{sort_expr}" for sort_expr in block_order],
    )
    return df.selectExpr("*", f"struct({', '.join(columns)}) AS _block"), group_window


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    block_order: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, sorted by ``block_order`` and then ``order_by``."""
    df, group_window = _with_block_column(df, keys, block_order)
    offsets = (
        df.groupBy("_block")
        .count()
        .selectExpr("_block", f"sum(count) {group_window} - count AS _offset")
    )
    return (
        df.join(offsets, "_block")
        .selectExpr(
            "*", f"_offset + row_number() {over(['_block'], order_by)} AS {output_col}"
        )
        .drop("_block", "_offset")
    )


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    block_order: Sequence[str],
    order_by: Sequence[str],
    column: str,
) -> DataFrame:
    """Add ``previous_<column>`` and ``next_<column>``, which are null at group boundaries.

    Rows are sorted by ``block_order`` and then by the ``order_by`` columns, ascending. ``column`` must not be null.
    """
    df, group_window = _with_block_column(df, keys, block_order)
    sort_key = f"struct({', '.join(order_by)})"
    block_window = over(["_block"], order_by)
    boundaries = (
        df.groupBy("_block")
        .agg(
            expr(f"min_by({column}, {sort_key}) AS head"),
            expr(f"max_by({column}, {sort_key}) AS tail"),
        )
        .selectExpr(
            "_block",
            f"lag(tail) {group_window} AS _before",
            f"lead(head) {group_window} AS _after",
        )
    )
    return (
        df.join(boundaries, "_block")
        .selectExpr(
            "*",
            f"coalesce(lag({column}) {block_window}, _before) AS previous_{column}",
            f"coalesce(lead({column}) {block_window}, _after) AS next_{column}",
        )
        .drop("_block", "_before", "_after")
    )
