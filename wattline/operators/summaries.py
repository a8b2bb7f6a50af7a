"""Dashboard summary tables built from daily efficiency rows.

Every mean is an unweighted mean of rows. Site counts are exact distinct
counts. Percentiles use Spark's mergeable quantile sketch, which aggregates
map-side like a sum; ``exact=True`` switches to an exact discrete percentile,
which has to gather a group's values and so is meant for checking.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000


def _percentile(col: str, p: float, exact: bool) -> Column:
    if exact:
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{col}`)")
    return F.percentile_approx(col, p, QUANTILE_ACCURACY)


def daily_kpis(daily_eff: DataFrame) -> DataFrame:
    """Per day: rows, distinct sites, total usage, mean intensity and mean area."""
    return (
        daily_eff.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("sitename").alias("n_buildings"),
            F.sum("total_usage").alias("total_usage"),
            F.avg("energy_per_sqm").alias("avg_energy_per_sqm"),
            F.avg("square_meters").alias("avg_square_meters"),
        )
        .orderBy("day")
    )


def utility_summary(daily_eff: DataFrame) -> DataFrame:
    """Per utility: distinct sites, rows, usage and mean intensity; most usage first."""
    return (
        daily_eff.groupBy("utility")
        .agg(
            F.count_distinct("sitename").alias("n_buildings"),
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("total_usage").alias("total_usage"),
            F.avg("energy_per_sqm").alias("avg_energy_per_sqm"),
        )
        .orderBy(F.col("total_usage").desc(), "utility")
    )


def building_summary(daily_eff: DataFrame, exact: bool = False) -> DataFrame:
    """Per site: rows, campus, mean area, usage, mean and 95th percentile intensity."""
    return (
        daily_eff.groupBy("sitename")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max("campusname").alias("campusname"),
            F.avg("square_meters").alias("avg_square_meters"),
            F.sum("total_usage").alias("total_usage"),
            F.avg("energy_per_sqm").alias("avg_energy_per_sqm"),
            _percentile("energy_per_sqm", 0.95, exact).alias("p95_energy_per_sqm"),
        )
        .orderBy(F.col("avg_energy_per_sqm").desc(), "sitename")
    )


def priority_comparison(flagged: DataFrame, exact: bool = False) -> DataFrame:
    """Per priority flag and utility: sites, usage, mean and 90th percentile intensity."""
    return (
        flagged.groupBy("is_priority", "utility")
        .agg(
            F.count_distinct("sitename").alias("n_buildings"),
            F.sum("total_usage").alias("total_usage"),
            F.avg("energy_per_sqm").alias("avg_energy_per_sqm"),
            _percentile("energy_per_sqm", 0.9, exact).alias("p90_energy_per_sqm"),
        )
        .orderBy("utility", "is_priority")
    )
