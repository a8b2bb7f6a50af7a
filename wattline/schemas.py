"""Declared schemas of the raw inputs.

Reading with a declared schema skips the extra pass that type inference costs
and keeps types stable when a monthly export changes its column set.
"""

from __future__ import annotations

from pyspark.sql import types as T

METER_READINGS = T.StructType(
    [
        T.StructField("meterid", T.LongType()),
        T.StructField("siteid", T.LongType()),
        T.StructField("sitename", T.StringType()),
        T.StructField("utility", T.StringType()),
        T.StructField("readingtime", T.TimestampType()),
        T.StructField("readingvalue", T.DoubleType()),
        T.StructField("readingunits", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("meterlabel", T.StringType()),
    ]
)

BUILDING_METADATA = T.StructType(
    [
        T.StructField("buildingname", T.StringType()),
        T.StructField("formalname", T.StringType()),
        T.StructField("alsoknownas", T.StringType()),
        T.StructField("grossarea", T.StringType()),
        T.StructField("campusname", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

WEATHER_HOURLY = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("temperature_2m", T.DoubleType()),
        T.StructField("relative_humidity_2m", T.DoubleType()),
        T.StructField("apparent_temperature", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("wind_speed_10m", T.DoubleType()),
        T.StructField("cloud_cover", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("partition_0", T.StringType()),
    ]
)

METER_DIRECTORY = T.StructType(
    [
        T.StructField("meterid", T.LongType()),
        T.StructField("buildingname", T.StringType()),
        T.StructField("utility", T.StringType()),
        T.StructField("readingkind", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("kwh_per_unit", T.DoubleType()),
    ]
)

# Columns a reading needs to count as usable.
READING_KEY_COLUMNS = ("readingtime", "readingvalue", "sitename", "utility")

# Measures of one weather observation, in the order the enriched table lists them.
WEATHER_MEASURES = (
    "temperature_2m",
    "relative_humidity_2m",
    "apparent_temperature",
    "precipitation",
    "wind_speed_10m",
    "cloud_cover",
)
