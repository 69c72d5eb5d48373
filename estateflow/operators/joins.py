"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from estateflow.workspace import materialize

MAX_BROADCAST_KEYS = 500_000
MAX_FILTER_VALUES = 1000


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to ``lookup_df``, which has few rows per key.

    The join is null-safe. Spark broadcasts ``lookup_df`` only if its measured size is small enough, and otherwise
    splits skewed partitions. It cannot split them if one side is already partitioned by the join key, as it is
    right after an aggregation; a null-safe join hashes its keys differently, which forces a separate shuffle on
    both sides. For the same reason, join multiple lookups on the same key to each other first.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize an aggregate that is usually small, then join it with ``skew_safe_join``.

    Spark would otherwise learn its size only after shuffling ``df``. Materializing makes the size known at
    planning time, so ``df`` is not shuffled if the summary is small enough to broadcast.
    """
    return skew_safe_join(df, materialize(summary_df, "summary"), keys, how)


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``df`` in the scan stage with a broadcast semi join on ``keys_df``, which should be cheap to count.

    This is only an optimisation. With too many keys to broadcast, all rows are kept, so callers must still match them.
    """
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if keys_df.count() <= MAX_BROADCAST_KEYS
        else df
    )


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate for file skipping that covers every value of ``column`` in ``df``.

    Uses an IN list if there are few distinct values, and a min/max range otherwise.
    """
    values = [
        value
        for (value,) in df.select(column)
        .distinct()
        .limit(MAX_FILTER_VALUES + 1)
        .collect()
    ]
    if len(values) <= MAX_FILTER_VALUES:
        return col(column).isin(values)
    return col(column).between(*df.agg(F.min(column), F.max(column)).first())
