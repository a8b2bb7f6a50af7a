"""Jobs over both meter feeds and the meter directory.

The folder holds ``meter_readings.parquet``, ``register_readings.parquet``,
``meter_directory.parquet``, ``building_metadata.parquet`` and
``weather_hourly.parquet``. Settled readings and energies that a job uses more
than once are stored first, so the raw readings are shuffled once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline import schemas
from wattline.functions.stages import store_stage
from wattline.operators import cleaning, efficiency, habits, metering
from wattline.plans.analysis import EnergyAnalysis
from wattline.sources.readers import read_buildings, read_meter_readings, read_weather, union_months
from wattline.sources.tables import TableStore


def _deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    return union_months([read_meter_readings(spark, f"{input_dir}/{name}.parquet") for name in ("meter_readings", "register_readings")])


def _settled(spark: SparkSession, input_dir: str) -> DataFrame:
    return metering.settle_readings(_deliveries(spark, input_dir))


def _directory(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(schemas.METER_DIRECTORY).parquet(f"{input_dir}/meter_directory.parquet")


def settle_readings(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """One valid reading per meter and time, stored as ``readings_settled``; the other rows go to ``readings_rejected``."""
    deliveries = _deliveries(spark, input_dir)
    with TableStore(spark, output) as store:
        store.write(metering.rejected_readings(deliveries), "readings_rejected")
        return store.write(metering.settle_readings(deliveries), "readings_settled")


def register_meter_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Use of meters that report an ever-growing register, between consecutive readings."""
    return metering.register_usage(_settled(spark, input_dir), _directory(spark, input_dir))


def building_energy_kwh(spark: SparkSession, input_dir: str, output: str | None = None) -> DataFrame:
    """Daily kWh per building and utility, stored as ``building_energy``; meters left out go to ``meters_unassigned``."""
    settled, directory = store_stage(_settled(spark, input_dir), "settled"), _directory(spark, input_dir)
    buildings = read_buildings(spark, f"{input_dir}/building_metadata.parquet")
    with TableStore(spark, output) as store:
        store.write(metering.unassigned_meters(settled, directory), "meters_unassigned")
        return store.write(metering.building_energy(metering.metered_energy(settled, directory), buildings), "building_energy")


def peak_demand(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each building's part in the hour of highest demand, per month and utility."""
    settled = store_stage(_settled(spark, input_dir), "settled")
    energy = metering.metered_energy(settled, _directory(spark, input_dir))
    return metering.peak_demand(store_stage(metering.hourly_demand(energy), "demand"))


def meter_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Signs of a communication or calibration fault per meter, to choose which meters to test."""
    return metering.meter_health(_settled(spark, input_dir))


def weather_adjusted_savings(spark: SparkSession, input_dir: str) -> DataFrame:
    """April's energy per building and utility against the use expected for its weather."""
    settled = store_stage(_settled(spark, input_dir), "settled")
    energy = metering.metered_energy(settled, _directory(spark, input_dir))
    daily = metering.building_energy(energy, read_buildings(spark, f"{input_dir}/building_metadata.parquet"))
    return metering.weather_adjusted_savings(daily, read_weather(spark, f"{input_dir}/weather_hourly.parquet"))


def overnight_base_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sites whose use hardly drops overnight, a sign of equipment running around the clock."""
    return metering.overnight_base_load(cleaning.trend_readings(read_meter_readings(spark, f"{input_dir}/meter_readings.parquet")))


def intensity_baseline_by_utility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Monthly and daily intensity baselines per utility, as utilities are metered in different units."""
    a = EnergyAnalysis.from_folder(spark, input_dir)
    return efficiency.baselines_by_utility(a.monthly_eff, a.daily_eff)


def abnormal_usage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Readings far above what the same meter normally shows at that hour."""
    settled = store_stage(_settled(spark, input_dir), "settled")
    return metering.abnormal_usage(metering.metered_usage(settled, _directory(spark, input_dir)))


def fill_missing_hours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Every meter's hourly series of the period, with missing hours estimated from its own habits."""
    return metering.fill_missing_hours(_settled(spark, input_dir), _directory(spark, input_dir))


def forecast_building_energy(spark: SparkSession, input_dir: str, first_day: str = "2025-04-24") -> DataFrame:
    """Each building's daily energy expected for the week from ``first_day``, beside the energy used."""
    energy = metering.metered_energy(store_stage(_settled(spark, input_dir), "settled"), _directory(spark, input_dir))
    buildings = read_buildings(spark, f"{input_dir}/building_metadata.parquet")
    return habits.forecast_energy(store_stage(metering.building_energy(energy, buildings), "energy"), first_day)


def load_shape_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Buildings grouped by the usual course of their day, so that unusual schedules stand out."""
    energy = metering.metered_energy(store_stage(_settled(spark, input_dir), "settled"), _directory(spark, input_dir))
    return habits.load_shape_groups(metering.hourly_demand(energy))
