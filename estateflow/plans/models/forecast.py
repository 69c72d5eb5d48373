"""Forecasts of daily supply."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from estateflow.catalog import job
from estateflow.plans.market.supply import daily_counts
from estateflow.sources.tables import read_tables
from estateflow.workspace import materialize

FORECAST_FROM = datetime.date(2024, 2, 1)

# The level tracks recent weeks; weekly seasonality changes slowly, so it uses a much longer history.
LEVEL_HALF_LIFE_DAYS = 42
SEASONAL_HALF_LIFE_DAYS = 365
# A bulk load can put any number of listings on one date. Cap each day's count at roughly this multiple of the
# highest other daily count within a week on either side, which clips isolated spikes but keeps sustained surges.
SPIKE_FACTOR = 2
# Reset the level to the last week's estimate when the difference exceeds both of these thresholds.
LEVEL_SHIFT_MIN_FRACTION = 0.4
LEVEL_SHIFT_MIN_STD_ERRORS = 5


def forecast_counts(
    counts: DataFrame, start: datetime.date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each market's ``listing_count`` for ``horizon_days`` from ``start``, using only earlier data.

    The forecast is an exponentially weighted level times a day-of-week seasonal factor. Days without listings
    count as 0, and factors for low-volume markets are shrunk towards 1. When a level shift is detected, the level
    is estimated from the last week alone.
    """
    window_spec = "PARTITION BY deal, city ORDER BY date"
    return counts.sparkSession.sql(
        f"""
        WITH calendar AS (
            SELECT deal, city, explode(sequence(min(date), DATE '{start}' + {horizon_days - 1})) AS date
            FROM {{counts}} WHERE date < DATE '{start}' GROUP BY deal, city
        ), days AS (
            SELECT deal, city, date, coalesce(listing_count, 0) AS actual_count, datediff(DATE '{start}', date) AS age
            FROM calendar LEFT JOIN {{counts}} USING (deal, city, date)
        ), series AS (
            SELECT *, least(actual_count, {SPIKE_FACTOR} * (1 + busiest_nearby)) AS n,
                   if(age > 0, pow(0.5, age / {LEVEL_HALF_LIFE_DAYS}), 0) AS recent,
                   if(age > 0, pow(0.5, age / {SEASONAL_HALF_LIFE_DAYS}), 0) AS lasting
            FROM (SELECT *, greatest(max(known_count) OVER week_before, max(known_count) OVER week_after)
                            AS busiest_nearby
                  FROM (SELECT *, if(age > 0, actual_count, NULL) AS known_count FROM days)
                  WINDOW week_before AS ({window_spec} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
                         week_after AS ({window_spec} ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING))
        ), rhythm AS (
            SELECT *, (sum(lasting * n) OVER weekday + 1)
                      / (sum(lasting) OVER weekday * sum(lasting * n) OVER market / sum(lasting) OVER market + 1)
                      AS factor
            FROM series
            WINDOW market AS (PARTITION BY deal, city), weekday AS (PARTITION BY deal, city, dayofweek(date))
        )
        SELECT deal, city, date, actual_count,
               factor * if(abs(last_week - level) > greatest({LEVEL_SHIFT_MIN_FRACTION} * level, {LEVEL_SHIFT_MIN_STD_ERRORS} * sqrt(level / 7)),
                           last_week, level) AS forecast_count
        FROM (SELECT *, sum(recent * n) OVER market / sum(recent * factor) OVER market AS level,
                     sum(if(age BETWEEN 1 AND 7, n, 0)) OVER market
                     / sum(if(age BETWEEN 1 AND 7, factor, 0)) OVER market AS last_week
              FROM rhythm WINDOW market AS (PARTITION BY deal, city))
        WHERE age <= 0
        """,
        counts=counts,
    )


@job
def supply_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily listing counts for February 2024 by deal and city, alongside the actual counts."""
    counts = materialize(
        daily_counts(*read_tables(spark, data_dir, "listings", "feeds")), "daily_counts"
    )
    return forecast_counts(counts, FORECAST_FROM)
