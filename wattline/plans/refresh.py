"""The full refresh: every stage from the raw inputs, in order, all tables stored.

Each stage writes its table whole (overwrite, never append) and the next
stage reads the stored table back, so every stage reads only tables finished
in this run and a lost executor recomputes from stored files, not from the
raw inputs. Readers see the sixteen tables once all are written; a run that
stops earlier changes none of them, and running it again rewrites every table
in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.operators import cleaning, trends
from wattline.operators.enrichment import BUILDING_COLUMNS
from wattline.plans.analysis import EnergyAnalysis
from wattline.plans.jobs import _priority_table, _write_dashboard, _write_error_dashboard
from wattline.sources.export import export_table, read_export
from wattline.sources.readers import InputPaths
from wattline.sources.tables import TableStore

STORED_TABLES = (
    "enriched",
    "meters_clean",
    "daily_trend",
    "monthly_trend",
    "hourly_trend",
    "priority_buildings",
    "daily_efficiency",
    "hourly_efficiency",
    "daily_efficiency_predictions",
    "dashboard_daily_kpis",
    "dashboard_utility_summary",
    "dashboard_building_summary",
    "dashboard_priority_vs_nonpriority",
    "regression_dashboard_building_summary",
    "regression_dashboard_timeseries",
    "regression_dashboard_error_distribution",
)

DASHBOARD_TABLES = (
    "dashboard_daily_kpis",
    "dashboard_utility_summary",
    "dashboard_building_summary",
    "dashboard_priority_vs_nonpriority",
    "regression_dashboard_building_summary",
    "regression_dashboard_timeseries",
    "regression_dashboard_error_distribution",
)


def run_full_refresh(spark: SparkSession, inputs: InputPaths, output: str | None = None) -> DataFrame:
    """Write the sixteen tables; returns (table_name, n_rows) per table."""
    a = EnergyAnalysis(spark, inputs)
    store = TableStore(spark, output)

    enriched = a.use("enriched", store.write(a.enriched, "enriched"))
    clean = a.use("clean", store.write(a.clean, "meters_clean"))
    a.use("trend_input", cleaning.trend_readings(clean, a.start, a.end))

    a.use("daily", store.write(trends.daily_trend(a.trend_input), "daily_trend"))
    a.use("monthly", store.write(a.monthly, "monthly_trend"))
    a.use("hourly", store.write(a.hourly, "hourly_trend"))

    # Building attributes come from the stored enriched table: its matched rows,
    # reduced to distinct (site, record) pairs once for the four stages using them.
    matched = enriched.filter(F.col("buildingname").isNotNull()).select("sitename", *BUILDING_COLUMNS)
    a.use("site_matches", store_stage(matched.distinct()))

    a.use("priority", store.write(_priority_table(a), "priority_buildings"))
    a.use("daily_eff", store.write(a.daily_eff, "daily_efficiency"))
    store.write(a.hourly_eff, "hourly_efficiency")

    a.use("predictions", store.write(a.predictions, "daily_efficiency_predictions"))
    _write_dashboard(a, store)
    _write_error_dashboard(a, store)
    store.publish()

    counts = [(name, store.read(name).count()) for name in STORED_TABLES]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint")


def full_refresh(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Full refresh over the inputs stored in ``input_dir``."""
    return run_full_refresh(spark, InputPaths.in_folder(input_dir), output)


def export_dashboard_tables(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Build the seven dashboard tables and export each as CSV and JSON lines.

    Returns (table_name, format, n_rows), counting the rows read back from
    each export.
    """
    a = EnergyAnalysis.from_folder(spark, input_dir)
    store = TableStore(spark, output)
    a.use("daily_eff", store_stage(a.daily_eff))
    a.use("predictions", store_stage(a.predictions))
    _write_dashboard(a, store)
    _write_error_dashboard(a, store)
    store.publish()

    counts = []
    for name in DASHBOARD_TABLES:
        table = store.read(name)
        for fmt in ("csv", "json"):
            path = f"{store.root}/exports/{name}/{fmt}"
            export_table(table, path, fmt)
            counts.append((name, fmt, read_export(table, path, fmt).count()))
    return spark.createDataFrame(counts, "table_name string, format string, n_rows bigint")
