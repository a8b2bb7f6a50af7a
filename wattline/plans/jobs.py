"""Runnable jobs: each takes a Spark session and the folder of raw inputs.

The folder holds ``meter_readings.parquet``, ``building_metadata.parquet`` and
``weather_hourly.parquet``. Query jobs return a lazy DataFrame. Jobs that
store tables take an ``output`` root (default: a database folder under the
session's warehouse) and return the stored result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.operators import cleaning, efficiency, enrichment, insights, names, observed_weather, regression, reports, trends
from wattline.plans.analysis import EnergyAnalysis
from wattline.sources.tables import TableStore, new_root
from wattline.streaming import merge

log = logging.getLogger(__name__)


def _analysis(spark: SparkSession, input_dir: str) -> EnergyAnalysis:
    return EnergyAnalysis.from_folder(spark, input_dir)


# --------------------------------------------------------------------------
# Stored stages
# --------------------------------------------------------------------------


def enrich_readings(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Readings of the period matched to buildings and weather; stored as ``enriched``."""
    a = _analysis(spark, input_dir)
    with TableStore(spark, output) as store:
        return store.write(a.enriched, "enriched")


def clean_meter_readings(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Readings with every key value present; stored as ``meters_clean``.

    Fails, naming them, when key columns are missing, before anything is
    written. Logs rows per delivered file and totals before and after.
    """
    a = _analysis(spark, input_dir)
    clean = a.clean
    for row in cleaning.cleaning_audit(a.raw_readings).orderBy(F.col("source_file").asc_nulls_last()).collect():
        log.info("cleaning %s: %d raw, %d clean", row["source_file"] or "all files", row["n_raw"], row["n_clean"])
    with TableStore(spark, output) as store:
        return store.write(clean, "meters_clean")


def energy_trends(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Daily, monthly and hour-of-day trends, stored; returns the daily trend."""
    a = _analysis(spark, input_dir)
    with TableStore(spark, output) as store:
        daily = a.use("daily", store.write(trends.daily_trend(a.trend_input), "daily_trend"))
        store.write(a.monthly, "monthly_trend")
        store.write(a.hourly, "hourly_trend")
    return daily


def refresh_after_delivery(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Add each delivered file to the stored trends; returns what each did to months published before.

    Files that the trends under ``output`` hold already are skipped.
    """
    return merge.refresh_after_delivery(spark, _analysis(spark, input_dir).raw_readings, output or new_root(spark))


def efficiency_priority(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """The Pareto set behind 80% of excess energy; also stores daily and hourly efficiency."""
    a = _analysis(spark, input_dir)
    a.use("dimension", store_stage(a.dimension))
    with TableStore(spark, output) as store:
        priority = store.write(_priority_table(a), "priority_buildings")
        store.write(a.daily_eff, "daily_efficiency")
        store.write(a.hourly_eff, "hourly_efficiency")
    return priority


def _priority_table(a: EnergyAnalysis) -> DataFrame:
    return a.priority.select(
        "month", "sitename", "utility", "total_usage", "n_readings", "square_meters", "campusname",
        "energy_per_sqm", "inefficiency_ratio", "excess_energy_per_sqm", "excess_energy_kwh",
        "cumulative_excess_kwh", "cumulative_pct",
    )


def intensity_model(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Held-out predictions of the linear model with their errors; stored once."""
    a = _analysis(spark, input_dir)
    a.use("daily_eff", store_stage(a.daily_eff))
    with TableStore(spark, output) as store:
        return store.write(a.predictions, "daily_efficiency_predictions")


def energy_dashboard_tables(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """The four dashboard summaries, stored; returns the daily KPI table."""
    a = _analysis(spark, input_dir)
    a.use("daily_eff", store_stage(a.daily_eff))
    with TableStore(spark, output) as store:
        return _write_dashboard(a, store)


def _write_dashboard(a: EnergyAnalysis, store: TableStore) -> DataFrame:
    kpis = store.write(a.kpis, "dashboard_daily_kpis")
    store.write(a.utility_summary, "dashboard_utility_summary")
    store.write(a.building_summary, "dashboard_building_summary")
    store.write(a.priority_comparison, "dashboard_priority_vs_nonpriority")
    return kpis.orderBy("day")


def model_error_dashboard(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Model errors by site, by day and by bucket, stored; returns the per-site table."""
    a = _analysis(spark, input_dir)
    a.use("predictions", store_stage(a.predictions))
    with TableStore(spark, output) as store:
        return _write_error_dashboard(a, store)


def _write_error_dashboard(a: EnergyAnalysis, store: TableStore) -> DataFrame:
    by_site = store.write(a.building_errors, "regression_dashboard_building_summary")
    store.write(a.daily_errors, "regression_dashboard_timeseries")
    store.write(a.error_distribution, "regression_dashboard_error_distribution")
    return by_site.orderBy(F.col("rmse").desc(), "sitename")


# --------------------------------------------------------------------------
# Links between the feeds
# --------------------------------------------------------------------------


def match_site_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """The building that each site name of the meter feed means, even if misspelt; doubtful names stay open."""
    a = _analysis(spark, input_dir)
    return names.match_site_names(a.raw_readings, a.buildings)


def latest_weather(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each counted reading with the weather last observed at its time, at most three hours earlier."""
    a = _analysis(spark, input_dir)
    readings = a.trend_input.select("meterid", "sitename", "utility", "readingtime", "readingvalue")
    return observed_weather.attach_latest_weather(readings, a.weather)


# --------------------------------------------------------------------------
# Ingest and trend queries
# --------------------------------------------------------------------------


def cleaning_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(_analysis(spark, input_dir).raw_readings)


def duplicate_readings_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per delivered file: exact repeats, resends of earlier files' readings and late rows."""
    return cleaning.delivery_audit(_analysis(spark, input_dir).raw_readings)


def reading_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    return enrichment.reading_timeline(_analysis(spark, input_dir).enriched)


def join_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    a = _analysis(spark, input_dir)
    return enrichment.join_coverage(a.raw_readings, a.buildings, a.weather, a.start, a.end)


def daily_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).daily


def monthly_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).monthly


def hourly_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).hourly.orderBy("hour")


def top_spikes(spark: SparkSession, input_dir: str) -> DataFrame:
    return trends.top_spikes(_analysis(spark, input_dir).trend_input, 20)


def latest_daily_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    return trends.latest_rows(_analysis(spark, input_dir).daily, "day", 10)


# --------------------------------------------------------------------------
# Efficiency queries
# --------------------------------------------------------------------------


def building_dimension(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).dimension


def daily_efficiency(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).daily_eff


def monthly_efficiency(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).monthly_eff


def hourly_efficiency(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).hourly_eff.orderBy("hour")


def intensity_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).baselines


def inefficiency_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).ratios.orderBy(F.col("inefficiency_ratio").desc_nulls_last(), "month", "sitename", "utility")


def excess_energy(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).excess


def pareto_cumulative(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).pareto.orderBy(F.col("excess_energy_kwh").desc(), "month", "sitename", "utility")


def priority_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).flagged


def above_baseline_flags(spark: SparkSession, input_dir: str) -> DataFrame:
    a = _analysis(spark, input_dir)
    return efficiency.flag_above_baseline(a.building_summary, a.daily_baseline)


# --------------------------------------------------------------------------
# Dashboard summaries
# --------------------------------------------------------------------------


def utility_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).utility_summary


def building_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).building_summary


def priority_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).priority_comparison


# --------------------------------------------------------------------------
# Model queries
# --------------------------------------------------------------------------


def baseline_prediction(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).baseline_prediction()


def model_features(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).features


def model_evaluation(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).evaluation()


def model_coefficients(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).coefficients()


def error_by_day(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).daily_errors


def error_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    return _analysis(spark, input_dir).error_distribution


# --------------------------------------------------------------------------
# Reports
# --------------------------------------------------------------------------


def monthly_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.monthly_totals(_analysis(spark, input_dir).monthly)


def hourly_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.hourly_profile(_analysis(spark, input_dir).hourly)


def utility_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.utility_totals(_analysis(spark, input_dir).monthly)


def utility_share(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.utility_share(reports.utility_totals(_analysis(spark, input_dir).monthly))


def top_intensity_values(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.top_intensity_values(_analysis(spark, input_dir).daily_eff, 15)


def pareto_top(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.pareto_top(_analysis(spark, input_dir).priority, 95.0, 15)


def actual_vs_predicted(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.actual_vs_predicted(_analysis(spark, input_dir).predictions, 100)


def prediction_timeseries(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.prediction_timeseries(_analysis(spark, input_dir).predictions, 30)


def kpi_series(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.kpi_series(_analysis(spark, input_dir).kpis)


def fine_error_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    return regression.error_histogram(_analysis(spark, input_dir).predictions, 2, "error_bucket").limit(10)


def site_list(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.site_list(_analysis(spark, input_dir).period_sites)


def building_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.building_directory(_analysis(spark, input_dir).site_matches, 100)


def top_consumers(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.top_consumers(_analysis(spark, input_dir).matched_usage(F.col("readingvalue").isNotNull()), 10)


def most_inefficient(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.most_inefficient(_analysis(spark, input_dir).daily_eff, 20)


def priority_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.priority_report(_analysis(spark, input_dir).priority, 15)


def recent_days(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.recent_days(_analysis(spark, input_dir).kpis, 30)


def utility_breakdown(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.utility_breakdown(_analysis(spark, input_dir).daily_eff)


def site_intensity_ranking(spark: SparkSession, input_dir: str, k: int | None = None) -> DataFrame:
    return reports.site_intensity_ranking(_analysis(spark, input_dir).daily_eff, k)


def sample_sites(spark: SparkSession, input_dir: str, n: int = 10, seed: int = 42) -> DataFrame:
    positive = F.col("sitename").isNotNull() & (F.col("readingvalue") > 0) & ~F.isnan("readingvalue")
    return reports.sample_sites(_analysis(spark, input_dir).matched_usage(positive), n, seed)


def latest_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.latest_kpis(_analysis(spark, input_dir).kpis)


def top_inefficient_buildings(spark: SparkSession, input_dir: str, k: int = 10) -> DataFrame:
    """The sites with the highest mean daily energy per square metre."""
    return reports.top_inefficient_buildings(_analysis(spark, input_dir).building_summary, k)


def model_accuracy(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.model_accuracy(_analysis(spark, input_dir).building_errors, 20)


def priority_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    return reports.priority_impact(_analysis(spark, input_dir).priority_comparison)


# --------------------------------------------------------------------------
# Insights
# --------------------------------------------------------------------------


def hourly_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.hourly_patterns(_analysis(spark, input_dir).hourly)


def day_over_day(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.day_over_day(_analysis(spark, input_dir).kpis)


def moving_average(spark: SparkSession, input_dir: str, days: int = 7) -> DataFrame:
    return insights.moving_average(_analysis(spark, input_dir).kpis, days)


def weekend_vs_weekday(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.weekend_vs_weekday(_analysis(spark, input_dir).kpis)


def campus_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.campus_ranking(_analysis(spark, input_dir).building_summary)


def site_map_layer(spark: SparkSession, input_dir: str) -> DataFrame:
    a = _analysis(spark, input_dir)
    return insights.site_map_layer(a.ratios, insights.site_coordinates(a.site_matches))


def size_vs_efficiency(spark: SparkSession, input_dir: str) -> DataFrame:
    a = _analysis(spark, input_dir)
    return insights.size_vs_efficiency(a.building_summary, a.building_errors)


def site_histogram(spark: SparkSession, input_dir: str, column: str = "avg_energy_per_sqm", width: float = 10) -> DataFrame:
    return insights.site_histogram(_analysis(spark, input_dir).building_summary, column, width)


def rank_tiers(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.rank_tiers(_analysis(spark, input_dir).building_summary)


def ratio_priority(spark: SparkSession, input_dir: str, ratio: float = 1.8) -> DataFrame:
    a = _analysis(spark, input_dir)
    return insights.ratio_priority(a.building_summary, a.daily_baseline, ratio)


def weather_correlation(spark: SparkSession, input_dir: str) -> DataFrame:
    a = _analysis(spark, input_dir)
    return insights.weather_correlation(a.trend_input, a.weather)


def baseline_alerts(spark: SparkSession, input_dir: str, factor: float = 1.5) -> DataFrame:
    a = _analysis(spark, input_dir)
    baselines = store_stage(insights.site_utility_baselines(a.trend_input))
    return insights.baseline_alerts(a.trend_input, baselines, factor)


def metering_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per site: share of the period's hours with at least one clean reading."""
    a = _analysis(spark, input_dir)
    return insights.metering_coverage(a.trend_input, a.start, a.end)


def seasonal_swing(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.seasonal_swing(reports.monthly_totals(_analysis(spark, input_dir).monthly))


def spike_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.spike_profile(trends.top_spikes(_analysis(spark, input_dir).trend_input, 20))


def underpredicted_sites(spark: SparkSession, input_dir: str, factor: float = 1.5) -> DataFrame:
    return insights.underpredicted_sites(_analysis(spark, input_dir).building_errors, factor)


def intensity_spread(spark: SparkSession, input_dir: str) -> DataFrame:
    return insights.intensity_spread(_analysis(spark, input_dir).building_summary)
