"""Exact quantiles of groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

# Values within about 0.1% of each other share a band, so the full BIGINT range needs fewer than 100,000 bands.
BANDS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count_col: str,
    weight: str = "1",
) -> DataFrame:
    """Return one row per group with its keys, its non-null value count in ``count_col``, and a column per quantile.

    Quantile q is at position ``q * (n - 1)`` of the sorted values, with linear interpolation. Each row counts as
    ``weight`` values. The built-in ``percentile`` would hold all of a group's values in one task. Instead, a
    histogram of logarithmic bands locates the target positions, and only the bands containing them are sorted.
    """
    positions = {
        name: f"({quantile!r}D * (total - 1))" for name, quantile in quantiles.items()
    }
    band_filter = " OR ".join(
        f"({pos} > below - 1 AND {pos} < below + n)" for pos in positions.values()
    )

    def interpolate(pos: str) -> str:
        low, high = (
            f"min(value) FILTER (WHERE upto > {round_fn}({pos}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{low} + ({pos} - floor({pos})) * ({high} - {low})"

    return df.sparkSession.sql(
        f"""
        WITH counted AS (
            SELECT *, coalesce(floor(sign(value) * log1p(abs(value)) * {BANDS_PER_LOG_UNIT}), 0) AS band
            FROM (SELECT struct({", ".join(keys)}) AS key, {value_col} AS value, sum({weight}) AS n
                  FROM {{rows}} WHERE {value_col} IS NOT NULL GROUP BY ALL)
        ), histogram AS (
            SELECT *, sum(n) OVER (PARTITION BY key ORDER BY band) - n AS below,
                   sum(n) OVER (PARTITION BY key) AS total
            FROM (SELECT key, band, sum(n) AS n FROM counted GROUP BY ALL)
        ), ranked AS (
            SELECT key, value, total, below + sum(n) OVER (PARTITION BY key, band ORDER BY value) AS upto
            FROM counted JOIN (SELECT key, band, below, total FROM histogram WHERE {band_filter}) USING (key, band)
        )
        SELECT key.*, * EXCEPT (key)
        FROM (SELECT key, total AS {count_col},
                     {", ".join(f"{interpolate(pos)} AS {name}" for name, pos in positions.items())}
              FROM ranked GROUP BY key, total)
        """,
        rows=df,
    )
