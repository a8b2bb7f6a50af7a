"""Loading delivered CSV files into the tables that every other job reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattline.sources import readers
from wattline.sources.readers import InputPaths
from wattline.sources.tables import new_root, point_catalog_table


def load_csv(spark: SparkSession, files: InputPaths, output: str | None = None) -> DataFrame:
    """Store monthly meter exports, building register and weather from CSV; returns the readings.

    ``files.readings`` may be a glob. Columns are matched by name; one that a
    file lacks is null for its rows. Values that cannot be read become null.
    Fails, naming it and writing nothing, if every file lacks a key column.

    The tables replace any previous version in ``output``, which can then serve
    as the input folder of every other job. SQL finds them as
    ``wattline.meter_readings``, ``wattline.building_metadata`` and
    ``wattline.weather_hourly``.
    """
    readings = readers.read_meter_readings(spark, files.readings, "csv")
    buildings = readers.read_buildings(spark, files.buildings, "csv")
    weather = readers.read_weather(spark, files.weather, "csv")
    output = (output or new_root(spark)).rstrip("/")
    _replace_input(buildings, output, readers.BUILDING_METADATA_TABLE)
    _replace_input(weather, output, readers.WEATHER_HOURLY_TABLE)
    return _replace_input(readings, output, readers.METER_READINGS_TABLE)


def _replace_input(df: DataFrame, folder: str, name: str) -> DataFrame:
    path = f"{folder}/{name}.parquet"
    df.write.mode("overwrite").parquet(path)
    stored = df.sparkSession.read.schema(df.schema).parquet(path)
    point_catalog_table(stored, name, path)
    return stored


def load_csv_folder(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Load ``meter_readings/*.csv``, ``building_metadata.csv`` and ``weather_hourly.csv`` of a folder."""
    files = InputPaths(
        readings=f"{folder}/{readers.METER_READINGS_TABLE}/*.csv",
        buildings=f"{folder}/{readers.BUILDING_METADATA_TABLE}.csv",
        weather=f"{folder}/{readers.WEATHER_HOURLY_TABLE}.csv",
    )
    return load_csv(spark, files, output)
