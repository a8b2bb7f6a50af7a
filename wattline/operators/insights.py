"""Analyses behind the dashboard tiles and the written findings.

Windows here run over tables with one row per hour of day, per day or per
campus, which stay small however many readings there are. Orderings over
sites use the bucketed positions of ``ordering`` instead of a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numeric import safe_div
from wattline.functions.time import utc_date, utc_hour_of_day, utc_hour_start
from wattline.operators.ordering import with_row_number

OVERNIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)


def hourly_patterns(hourly: DataFrame) -> DataFrame:
    """Load shape: share of usage per hour, ratio to the peak, peak and overnight flags."""
    totals = hourly.agg(F.sum("total_energy").alias("_sum"), F.max("total_energy").alias("_peak"))
    return (
        hourly.crossJoin(F.broadcast(totals))
        .select(
            "hour",
            "total_energy",
            safe_div(F.lit(100.0) * F.col("total_energy"), F.col("_sum")).alias("share_pct"),
            safe_div(F.col("total_energy"), F.col("_peak")).alias("ratio_to_peak"),
            F.coalesce(F.col("total_energy") == F.col("_peak"), F.lit(False)).alias("is_peak"),
            F.col("hour").isin(*OVERNIGHT_HOURS).alias("is_overnight"),
        )
        .orderBy("hour")
    )


def day_over_day(kpis: DataFrame) -> DataFrame:
    """Percentage change of daily usage from the calendar day before; null after a gap."""
    day_no = F.unix_date(utc_date(F.col("day")))
    w = Window.orderBy("_d")
    return (
        kpis.select("day", "total_usage", day_no.alias("_d"))
        .withColumn("_prev_d", F.lag("_d").over(w))
        .withColumn("_prev", F.lag("total_usage").over(w))
        .select(
            "day",
            "total_usage",
            F.when(
                F.col("_prev_d") == F.col("_d") - 1,
                safe_div(F.lit(100.0) * (F.col("total_usage") - F.col("_prev")), F.col("_prev")),
            ).alias("pct_change"),
        )
        .orderBy("day")
    )


def moving_average(kpis: DataFrame, days: int = 7) -> DataFrame:
    """Mean daily usage over the days present in the trailing ``days`` calendar days."""
    w = Window.orderBy("_d").rangeBetween(-(days - 1), 0)
    return (
        kpis.withColumn("_d", F.unix_date(utc_date(F.col("day"))))
        .select("day", "total_usage", F.avg("total_usage").over(w).alias("moving_avg"))
        .orderBy("day")
    )


def weekend_vs_weekday(kpis: DataFrame) -> DataFrame:
    """Mean daily usage on Saturdays and Sundays, on other days, and the gap in percent."""
    weekend = F.weekday(utc_date(F.col("day"))) >= 5
    means = kpis.agg(
        F.avg(F.when(weekend, F.col("total_usage"))).alias("weekend_avg_usage"),
        F.avg(F.when(~weekend, F.col("total_usage"))).alias("weekday_avg_usage"),
    )
    return means.withColumn(
        "gap_pct",
        safe_div(F.lit(100.0) * (F.col("weekend_avg_usage") - F.col("weekday_avg_usage")), F.col("weekday_avg_usage")),
    )


def campus_ranking(summary: DataFrame) -> DataFrame:
    """Per campus: sites, usage, mean site intensity and its rank (ties share a rank)."""
    per_campus = summary.groupBy("campusname").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.sum("total_usage").alias("total_usage"),
        F.avg("avg_energy_per_sqm").alias("avg_site_intensity"),
    )
    w = Window.orderBy(F.col("avg_site_intensity").desc_nulls_last())
    return per_campus.withColumn("intensity_rank", F.rank().over(w).cast("int")).orderBy(
        "intensity_rank", F.col("campusname").asc_nulls_first()
    )


def site_coordinates(matches: DataFrame) -> DataFrame:
    """Per site, the greatest (latitude, longitude) pair among its matched records."""
    best = F.max(F.struct("latitude", "longitude"))
    return (
        matches.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .groupBy("sitename")
        .agg(best.alias("_c"))
        .select("sitename", F.col("_c.latitude").alias("latitude"), F.col("_c.longitude").alias("longitude"))
    )


def site_map_layer(ratios: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Per site and utility: coordinates and mean monthly inefficiency ratio."""
    per_site = ratios.groupBy("sitename", "utility").agg(F.avg("inefficiency_ratio").alias("avg_inefficiency_ratio"))
    return per_site.join(coordinates, "sitename", "left").select(
        "sitename", "utility", "latitude", "longitude", "avg_inefficiency_ratio"
    )


def size_vs_efficiency(summary: DataFrame, building_errors: DataFrame) -> DataFrame:
    """Per site: area, mean intensity and the model's MAE (null without test rows)."""
    return summary.join(building_errors.select("sitename", "mae"), "sitename", "left").select(
        "sitename", "avg_square_meters", "avg_energy_per_sqm", "mae"
    )


def site_histogram(summary: DataFrame, column: str = "avg_energy_per_sqm", width: float = 10) -> DataFrame:
    """Number of sites per fixed-width bucket of a site measure."""
    bucket = (F.floor(F.col(column) / F.lit(width)) * F.lit(width)).cast("long")
    return (
        summary.filter(F.col(column).isNotNull())
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_sites"))
        .orderBy("bucket")
    )


def tier_of(rank_col: str = "rank"):
    r = F.col(rank_col)
    return (
        F.when(r <= 2, "critical")
        .when(r <= 5, "high")
        .when(r <= 10, "medium")
        .when(r <= 15, "baseline")
    )


def rank_tiers(summary: DataFrame, buckets: int = 64) -> DataFrame:
    """Sites ranked by mean intensity; the top fifteen labelled by tier."""
    ranked = with_row_number(
        summary.select("sitename", "avg_energy_per_sqm"), "avg_energy_per_sqm", ["sitename"], "rank", True, buckets
    )
    return ranked.withColumn("tier", tier_of("rank")).select("sitename", "avg_energy_per_sqm", "rank", "tier").orderBy("rank")


def ratio_priority(summary: DataFrame, baseline: DataFrame, ratio: float = 1.8) -> DataFrame:
    """Sites at or above ``ratio`` x baseline against the rest: counts, shares, mean intensity."""
    flagged = summary.crossJoin(F.broadcast(baseline)).withColumn(
        "high_ratio", F.col("avg_energy_per_sqm") >= F.lit(ratio) * F.col("baseline")
    )
    all_sites = summary.agg(F.count(F.lit(1)).alias("_all"))
    return (
        flagged.groupBy("high_ratio")
        .agg(F.count(F.lit(1)).alias("n_sites"), F.avg("avg_energy_per_sqm").alias("avg_intensity"))
        .crossJoin(F.broadcast(all_sites))
        .select(
            "high_ratio",
            "n_sites",
            safe_div(F.lit(100.0) * F.col("n_sites"), F.col("_all")).alias("share_of_sites_pct"),
            "avg_intensity",
        )
        .orderBy("high_ratio")
    )


def weather_correlation(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Per utility, Pearson correlation of hourly total usage with temperature.

    Repeated weather rows of an hour do not change its mean temperature. The
    correlation is built from population covariance and standard deviations,
    and is null when either side is constant or there are fewer than 2 hours.
    """
    usage = readings.groupBy("utility", utc_hour_start(F.col("readingtime")).alias("hour_ts")).agg(
        F.sum("readingvalue").alias("usage")
    )
    temperature = (
        weather.groupBy(utc_hour_start(F.col("date")).alias("hour_ts"))
        .agg(F.avg("temperature_2m").alias("temperature"))
        .filter(F.col("temperature").isNotNull())
    )
    pairs = usage.join(temperature, "hour_ts", "inner")
    stats = pairs.groupBy("utility").agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.covar_pop("usage", "temperature").alias("_cov"),
        F.stddev_pop("usage").alias("_su"),
        F.stddev_pop("temperature").alias("_st"),
    )
    return stats.select(
        "utility",
        "n_hours",
        F.when(F.col("n_hours") >= 2, safe_div(F.col("_cov"), F.col("_su") * F.col("_st"))).alias("correlation"),
    ).orderBy("utility")


def site_utility_baselines(readings: DataFrame) -> DataFrame:
    """Mean reading per (site, utility)."""
    return readings.groupBy("sitename", "utility").agg(F.avg("readingvalue").alias("baseline_value"))


def baseline_alerts(readings: DataFrame, baselines: DataFrame, factor: float = 1.5) -> DataFrame:
    """Readings more than ``factor`` times the mean reading of their site and utility.

    ``baselines`` comes from ``site_utility_baselines``; aggregating first and
    joining back avoids shuffling every reading by site, which would put a
    site holding a third of the readings into a single task.
    """
    return (
        readings.join(baselines, ["sitename", "utility"], "inner")
        .filter(F.col("readingvalue") > F.lit(factor) * F.col("baseline_value"))
        .select(
            "meterid",
            "sitename",
            "utility",
            "readingtime",
            "readingvalue",
            "baseline_value",
            safe_div(F.col("readingvalue"), F.col("baseline_value")).alias("ratio"),
        )
    )


def metering_coverage(readings: DataFrame, start: str, end: str) -> DataFrame:
    """Per site: meters, hours of the period with at least one reading, and coverage.

    ``readings`` are clean readings of the period ``[start, end)``. A site is
    complete when every hour of the period has a reading from one of its
    meters. Hours are counted per site after a map-side distinct of (site,
    hour), so a site holding many of the readings adds one row per hour.
    """
    hours_in_period = (F.unix_seconds(F.lit(end).cast("timestamp")) - F.unix_seconds(F.lit(start).cast("timestamp"))) / 3600
    per_site = readings.groupBy("sitename").agg(
        F.count_distinct("meterid").alias("n_meters"),
        F.count_distinct(utc_hour_start(F.col("readingtime"))).alias("hours_with_readings"),
    )
    return (
        per_site.withColumn("hours_in_period", hours_in_period.cast("long"))
        .withColumn("coverage_pct", F.lit(100.0) * F.col("hours_with_readings") / F.col("hours_in_period"))
        .withColumn("complete", F.col("hours_with_readings") == F.col("hours_in_period"))
        .select("sitename", "n_meters", "hours_in_period", "hours_with_readings", "coverage_pct", "complete")
        .orderBy(F.col("coverage_pct").desc(), "sitename")
    )


def seasonal_swing(totals: DataFrame) -> DataFrame:
    """Peak and lowest month of usage and the gap, in units and percent."""
    return totals.agg(
        F.max_by("month", "total_usage").alias("peak_month"),
        F.max("total_usage").alias("peak_usage"),
        F.min_by("month", "total_usage").alias("low_month"),
        F.min("total_usage").alias("low_usage"),
    ).select(
        "peak_month",
        "peak_usage",
        "low_month",
        "low_usage",
        (F.col("peak_usage") - F.col("low_usage")).alias("gap"),
        safe_div(F.lit(100.0) * (F.col("peak_usage") - F.col("low_usage")), F.col("low_usage")).alias("gap_pct"),
    )


def spike_profile(spikes: DataFrame) -> DataFrame:
    """First and last time, distinct days and overnight count of the top spikes."""
    return spikes.agg(
        F.count(F.lit(1)).alias("n_spikes"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_distinct(utc_date(F.col("ts"))).alias("n_days"),
        F.count_if(utc_hour_of_day(F.col("ts")).isin(*OVERNIGHT_HOURS)).alias("n_overnight"),
    )


def underpredicted_sites(building_errors: DataFrame, factor: float = 1.5) -> DataFrame:
    """Sites whose mean actual intensity exceeds ``factor`` x mean prediction."""
    return (
        building_errors.filter(F.col("avg_actual") > F.lit(factor) * F.col("avg_predicted"))
        .select(
            "sitename",
            "avg_actual",
            "avg_predicted",
            safe_div(F.col("avg_actual"), F.col("avg_predicted")).alias("ratio"),
        )
        .orderBy(F.col("ratio").desc_nulls_last(), "sitename")
    )


def intensity_spread(summary: DataFrame, buckets: int = 64) -> DataFrame:
    """Highest site intensity over the lowest and over the exact median.

    The median is found from distributed positions: the values at the middle
    position(s) of the ascending order, averaged when the count is even.
    """
    values = summary.select("sitename", "avg_energy_per_sqm").filter(F.col("avg_energy_per_sqm").isNotNull())
    positioned = with_row_number(values, "avg_energy_per_sqm", ["sitename"], "_pos", False, buckets)
    n = values.agg(F.count(F.lit(1)).alias("_n"))
    lo = F.floor((F.col("_n") + 1) / 2)
    hi = F.floor(F.col("_n") / 2) + 1
    median = (
        positioned.crossJoin(F.broadcast(n))
        .filter((F.col("_pos") == lo) | (F.col("_pos") == hi))
        .agg(F.avg("avg_energy_per_sqm").alias("median_intensity"))
    )
    extremes = values.agg(F.max("avg_energy_per_sqm").alias("max_intensity"), F.min("avg_energy_per_sqm").alias("min_intensity"))
    return extremes.crossJoin(median).select(
        "max_intensity",
        "min_intensity",
        "median_intensity",
        safe_div(F.col("max_intensity"), F.col("min_intensity")).alias("max_to_min"),
        safe_div(F.col("max_intensity"), F.col("median_intensity")).alias("max_to_median"),
    )
