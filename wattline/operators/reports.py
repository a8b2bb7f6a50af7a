"""Report queries behind the dashboard pages.

Each limit is a parameter. Every limited sort carries a tie-break on the row
key, so the same input always gives the same rows. ``orderBy`` directly
followed by ``limit`` is planned as a per-task top-k, not a full sort.
Display rounding is half-up on the decimal form of the value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.numeric import parse_plain_decimal, safe_div


def monthly_totals(monthly: DataFrame) -> DataFrame:
    """Usage per month over all sites and utilities, in month order."""
    return monthly.groupBy("month").agg(F.sum("total_usage").alias("total_usage")).orderBy("month")


def hourly_profile(hourly: DataFrame) -> DataFrame:
    """Mean hourly-trend usage per hour of day, in hour order."""
    return hourly.groupBy("hour").agg(F.avg("total_energy").alias("avg_usage")).orderBy("hour")


def utility_totals(monthly: DataFrame) -> DataFrame:
    """Usage per utility over all sites, including those without an area."""
    return monthly.groupBy("utility").agg(F.sum("total_usage").alias("total")).orderBy(
        F.col("total").desc(), "utility"
    )


def utility_share(totals: DataFrame) -> DataFrame:
    """Each utility's percentage of all usage, to one decimal."""
    grand = totals.agg(F.sum("total").alias("_grand"))
    return (
        totals.crossJoin(F.broadcast(grand))
        .select("utility", "total", F.round(safe_div(F.lit(100.0) * F.col("total"), F.col("_grand")), 1).alias("share_pct"))
        .orderBy(F.col("total").desc(), "utility")
    )


def top_intensity_values(daily_eff: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` highest distinct (site, daily intensity) pairs."""
    return (
        daily_eff.filter(F.col("energy_per_sqm").isNotNull())
        .select("sitename", "energy_per_sqm")
        .distinct()
        .orderBy(F.col("energy_per_sqm").desc(), "sitename")
        .limit(k)
    )


def pareto_top(priority: DataFrame, max_pct: float = 95.0, k: int = 15) -> DataFrame:
    """The ``k`` priority rows with the most excess energy, with their share."""
    return (
        priority.filter(F.col("cumulative_pct") <= max_pct)
        .orderBy(F.col("excess_energy_kwh").desc(), "month", "sitename", "utility")
        .limit(k)
        .select("sitename", "excess_energy_kwh", "cumulative_pct")
    )


def actual_vs_predicted(pred: DataFrame, n: int = 100) -> DataFrame:
    """``n`` (actual, predicted) pairs of test rows, chosen by row key."""
    return (
        pred.orderBy("sitename", "day", "utility")
        .limit(n)
        .select(F.col("energy_per_sqm").alias("actual"), F.col("prediction").alias("predicted"))
    )


def prediction_timeseries(pred: DataFrame, n: int = 30) -> DataFrame:
    """Mean actual and predicted intensity for the ``n`` earliest test days."""
    return (
        pred.groupBy("day")
        .agg(F.avg("energy_per_sqm").alias("actual"), F.avg("prediction").alias("predicted"))
        .orderBy("day")
        .limit(n)
    )


def kpi_series(kpis: DataFrame) -> DataFrame:
    """Daily usage and mean intensity in day order."""
    return kpis.select("day", "total_usage", "avg_energy_per_sqm").orderBy("day")


def site_list(sites: DataFrame) -> DataFrame:
    """Distinct site names, sorted by code point, a null first."""
    return sites.select("sitename").distinct().orderBy(F.col("sitename").asc_nulls_first())


def building_directory(matches: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` distinct (site, building, campus, area text) tuples by site."""
    return (
        matches.filter(F.col("grossarea").isNotNull())
        .select("sitename", "buildingname", "campusname", "grossarea")
        .distinct()
        .orderBy("sitename", "buildingname", "campusname", "grossarea")
        .limit(n)
    )


def top_consumers(usage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (site, utility) pairs with the largest usage.

    ``usage`` comes from ``enrichment.matched_usage``, so a reading matched
    twice counts twice. NaN totals sort above every number.
    """
    return (
        usage.groupBy("sitename", "utility")
        .agg(F.sum("usage").alias("total_consumption"), F.sum("readings").alias("reading_count"))
        .orderBy(F.col("total_consumption").desc(), "sitename", "utility")
        .limit(k)
        .select("sitename", "total_consumption", "utility", "reading_count")
    )


def most_inefficient(daily_eff: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (site, utility, campus) groups with the highest rounded mean intensity."""
    return (
        daily_eff.groupBy("sitename", "utility", "campusname")
        .agg(
            F.round(F.avg("energy_per_sqm"), 2).alias("avg_energy_per_sqm"),
            F.round(F.avg("square_meters"), 0).alias("building_size_sqm"),
        )
        .orderBy(F.col("avg_energy_per_sqm").desc(), "sitename", "utility", "campusname")
        .limit(k)
        .select("sitename", "avg_energy_per_sqm", "building_size_sqm", "utility", "campusname")
    )


def priority_report(priority: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest priority rows in MWh with share and multiple, rounded."""
    return (
        priority.orderBy(F.col("excess_energy_kwh").desc(), "month", "sitename", "utility")
        .limit(k)
        .select(
            "sitename",
            F.round(F.col("excess_energy_kwh") / F.lit(1000.0), 1).alias("excess_MWh"),
            F.round(F.col("cumulative_pct"), 1).alias("cumulative_percent"),
            F.round(F.col("inefficiency_ratio"), 2).alias("inefficiency_multiplier"),
            "month",
            "utility",
        )
    )


def recent_days(kpis: DataFrame, n: int = 30) -> DataFrame:
    """The ``n`` latest days: site count, usage in GWh, mean intensity."""
    return (
        kpis.orderBy(F.col("day").desc())
        .limit(n)
        .select(
            "day",
            "n_buildings",
            F.round(F.col("total_usage") / F.lit(1e6), 2).alias("total_GWh"),
            F.round(F.col("avg_energy_per_sqm"), 2).alias("avg_efficiency"),
        )
    )


def utility_breakdown(daily_eff: DataFrame) -> DataFrame:
    """Per utility: distinct sites, usage in GWh and mean intensity, rounded."""
    return (
        daily_eff.groupBy("utility")
        .agg(
            F.count_distinct("sitename").alias("num_buildings"),
            F.round(F.sum("total_usage") / F.lit(1e6), 2).alias("total_GWh"),
            F.round(F.avg("energy_per_sqm"), 2).alias("avg_efficiency"),
        )
        .orderBy(F.col("total_GWh").desc(), "utility")
    )


def site_intensity_ranking(daily_eff: DataFrame, k: int | None = None) -> DataFrame:
    """Mean daily intensity per site, highest first; all sites or the top ``k``."""
    ranked = (
        daily_eff.groupBy("sitename")
        .agg(F.avg("energy_per_sqm").alias("avg_eff"))
        .orderBy(F.col("avg_eff").desc(), "sitename")
    )
    return ranked.limit(k) if k is not None else ranked


def sample_sites(usage: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` groups drawn by a seeded hash of the group key, with their mean reading.

    ``usage`` comes from ``enrichment.matched_usage``. A group is (site,
    building, campus, area text, utility). The same seed always returns the
    same groups.
    """
    groups = (
        usage.groupBy("sitename", "buildingname", "campusname", "grossarea", "utility")
        .agg((F.sum("usage") / F.sum("readings")).alias("_avg"), F.sum("readings").alias("readings"))
    )
    draw = F.md5(
        F.concat_ws(
            "\u0001",
            F.lit(str(seed)),
            *[F.coalesce(F.col(c), F.lit("\u0000")) for c in ("sitename", "buildingname", "campusname", "grossarea", "utility")],
        )
    )
    return (
        groups.orderBy(draw, "sitename")
        .limit(n)
        .select(
            F.col("sitename").alias("building_name"),
            F.col("buildingname").alias("formal_name"),
            F.col("campusname").alias("campus"),
            F.round(parse_plain_decimal(F.col("grossarea")), 0).alias("size_sqm"),
            "utility",
            F.round(F.col("_avg"), 2).alias("avg_consumption"),
            "readings",
        )
    )


def latest_kpis(kpis: DataFrame) -> DataFrame:
    """The newest day's site count, usage and rounded mean intensity."""
    return (
        kpis.orderBy(F.col("day").desc())
        .limit(1)
        .select("day", "n_buildings", "total_usage", F.round(F.col("avg_energy_per_sqm"), 2).alias("avg_efficiency"))
    )


def top_inefficient_buildings(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sites with the highest (unrounded) mean daily intensity."""
    return (
        summary.orderBy(F.col("avg_energy_per_sqm").desc(), "sitename")
        .limit(k)
        .select(
            "sitename",
            F.round(F.col("avg_energy_per_sqm"), 2).alias("efficiency"),
            F.round(F.col("total_usage") / F.lit(1000.0), 0).alias("total_usage_MWh"),
            "campusname",
        )
    )


def model_accuracy(building_errors: DataFrame, k: int = 20) -> DataFrame:
    """Per-site accuracy of the ``k`` sites with the worst RMSE, rounded."""
    accuracy = F.lit(100.0) * (F.lit(1.0) - safe_div(F.col("mae"), F.col("avg_actual")))
    return (
        building_errors.orderBy(F.col("rmse").desc(), "sitename")
        .limit(k)
        .select(
            "sitename",
            F.round(F.col("avg_actual"), 2).alias("actual_efficiency"),
            F.round(F.col("avg_predicted"), 2).alias("predicted_efficiency"),
            F.round(F.col("mae"), 2).alias("mean_abs_error"),
            F.round(F.when(F.col("avg_actual") != 0, accuracy), 1).alias("accuracy_pct"),
        )
    )


def priority_impact(comparison: DataFrame) -> DataFrame:
    """Priority versus normal sites per utility, rounded for display."""
    return comparison.orderBy("utility", "is_priority").select(
        F.when(F.col("is_priority") == 1, "Priority").otherwise("Normal").alias("category"),
        "utility",
        "n_buildings",
        F.round(F.col("avg_energy_per_sqm"), 2).alias("avg_efficiency"),
        F.round(F.col("total_usage") / F.lit(1e6), 2).alias("total_usage_GWh"),
    )
