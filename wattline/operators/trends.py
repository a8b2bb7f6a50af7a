"""Usage trends at day, month and hour-of-day grain.

All three start from the clean readings of the period (``trend_readings``).
Sums and counts are algebraic, so every aggregate is combined map-side before
the shuffle: a site holding a third of all readings costs one partial row per
task, not a hot reducer. The monthly trend is rolled up from the daily one,
which is already far smaller than the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.time import utc_date, utc_day_start, utc_hour_of_day, utc_month_start


def daily_trend(readings: DataFrame) -> DataFrame:
    """Usage and reading count per UTC day, site and utility."""
    return (
        readings.groupBy(
            utc_day_start(F.col("readingtime")).alias("day"),
            F.col("sitename"),
            F.col("utility"),
        )
        .agg(F.sum("readingvalue").alias("total_usage"), F.count(F.lit(1)).alias("n_readings"))
    )


def monthly_trend(daily: DataFrame) -> DataFrame:
    """The daily trend rolled up to the first instant of each UTC month."""
    return (
        daily.groupBy(utc_month_start(F.col("day")).alias("month"), "sitename", "utility")
        .agg(F.sum("total_usage").alias("total_usage"), F.sum("n_readings").alias("n_readings"))
    )


def hourly_trend(readings: DataFrame, agg: str = "sum") -> DataFrame:
    """Usage by UTC hour of day over all sites and utilities together.

    ``agg="avg"`` gives the mean reading per hour of day instead of the total.
    """
    value = F.avg("readingvalue") if agg == "avg" else F.sum("readingvalue")
    return readings.groupBy(utc_hour_of_day(F.col("readingtime")).alias("hour")).agg(value.alias("total_energy"))


def top_spikes(readings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest single readings with their times.

    ``orderBy`` next to ``limit`` plans a per-task top-k merged on the driver,
    so no full sort of the readings happens.
    """
    return (
        readings.orderBy(F.col("readingvalue").desc(), F.col("readingtime"), F.col("meterid"))
        .limit(k)
        .select(F.col("readingtime").alias("ts"), F.col("readingvalue").alias("energy_value"))
    )


def latest_rows(trend: DataFrame, time_col: str = "day", n: int = 10) -> DataFrame:
    """The ``n`` newest rows of a trend, newest first (ties by site, utility)."""
    return trend.orderBy(F.col(time_col).desc(), "sitename", "utility").limit(n)


def first_rows(trend: DataFrame, time_col: str = "day", n: int = 200) -> DataFrame:
    """The first ``n`` rows of a trend by time, utility and site, for a look at its start."""
    return trend.orderBy(time_col, "utility", "sitename").limit(n)


def add_calendar_fields(readings: DataFrame) -> DataFrame:
    """Adds the reading's time as ``ts``, its value as ``usage``, and UTC ``month``, ``day`` of month and ``hour``."""
    date = utc_date(F.col("readingtime"))
    return readings.withColumns(
        {
            "ts": F.col("readingtime"),
            "usage": F.col("readingvalue").cast("double"),
            "month": F.month(date),
            "day": F.dayofmonth(date),
            "hour": utc_hour_of_day(F.col("readingtime")),
        }
    )
