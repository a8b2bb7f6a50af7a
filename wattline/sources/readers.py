"""Readers for the three raw inputs.

Meter readings in Parquet are read with the files' own schema (merged across
monthly files) and then aligned by column name to the declared schema, so a
file without ``meterlabel`` gives nulls there and a file without a key column
can still be reported by name. CSV exports are read one file at a time, because a glob of
CSV files with different headers would be matched by position, not by name.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattline import schemas
from wattline.operators.cleaning import check_key_columns
from wattline.sources.export import CSV_READING

METER_READINGS_TABLE = "meter_readings"
BUILDING_METADATA_TABLE = "building_metadata"
WEATHER_HOURLY_TABLE = "weather_hourly"


def align_to_schema(df: DataFrame, schema: T.StructType, keep_extra: bool = False) -> DataFrame:
    """Select the schema's columns by name, casting each; absent ones become null.

    Casts use ``try_cast`` so a malformed value becomes null instead of failing
    the job. A time given as text without an offset is UTC. With ``keep_extra``
    the input's other columns follow unchanged.
    """
    present = dict(df.dtypes)
    cols = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(field.name)
            if present[field.name] == "string" and isinstance(field.dataType, T.TimestampType):
                value = _with_offset(value)
            cols.append(value.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    if keep_extra:
        declared = {f.name for f in schema.fields}
        cols.extend(F.col(c) for c in df.columns if c not in declared)
    return df.select(*cols)


def _with_offset(text: Column) -> Column:
    """A time as text, marked as UTC if it names no offset."""
    text = F.trim(text)
    date = r"^\d{4}-\d{1,2}-\d{1,2}"
    return (
        F.when(text.rlike(date + "$"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(date + r"[ T]\d{1,2}:\d{1,2}(:\d{1,2}(\.\d*)?)?$"), F.concat(text, F.lit("Z")))
        .otherwise(text)
    )


def union_months(frames: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by column name; a column missing from a frame is null there."""
    if not frames:
        raise ValueError("union_months needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_parquet_raw(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Parquet files with their own (merged) schema, nothing cast."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def expand_paths(spark: SparkSession, patterns: Iterable[str]) -> list[str]:
    """Files and folders matching each path or glob pattern, in name order."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    files: list[str] = []
    for pattern in patterns:
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        statuses = path.getFileSystem(conf).globStatus(path) or []
        matched = sorted(str(st.getPath().toString()) for st in statuses)
        files.extend(matched if matched else [pattern])
    return files


def _text_spans_lines(spark: SparkSession, paths: Sequence[str]) -> set[int]:
    """Positions of the files in which quoted text may hold line breaks.

    Quotes come in pairs, so text that goes on in the next line leaves a line
    with an odd number of them. One pass over the plain lines, read in splits,
    tells this for all files; a stray quote only costs a file its splits.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    lines = [spark.read.text(path).select(F.lit(i).alias("file"), (quotes % 2).alias("odd")) for i, path in enumerate(paths)]
    return {row.file for row in reduce(DataFrame.union, lines).where("odd = 1").select("file").distinct().collect()}


def read_csv_files(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """CSV files with a header, all columns text, aligned by name across files.

    ``files`` maps each path to the name that its rows get as ``source_file``,
    unless the file has that column. Each is read on its own: together, Spark
    would apply the first file's header to every file by position. A file may
    also be a folder of parts, each with the header.

    Large files are read by many tasks at once. Only files in which quoted text
    spans lines are read by one task per part. Files that share their name,
    header and way of reading, such as parts listed one by one, share a scan.
    """
    paths = list(files)
    whole = _text_spans_lines(spark, paths)
    alike: dict[tuple[str, bool, T.StructType], list[str]] = {}
    for i, path in enumerate(paths):
        header = spark.read.options(**CSV_READING, multiLine=i in whole).csv(path).schema
        alike.setdefault((files[path], i in whole, header), []).append(path)
    frames = []
    for (name, spans_lines, header), same in alike.items():
        frame = spark.read.schema(header).options(**CSV_READING, multiLine=spans_lines).csv(same)
        if "source_file" not in frame.columns:
            frame = frame.withColumn("source_file", F.lit(name))
        frames.append(frame)
    return union_months(frames)


def read_csv_raw(spark: SparkSession, patterns: Iterable[str]) -> DataFrame:
    """The CSV files that match the paths or globs, under their own names."""
    return read_csv_files(spark, {path: path.rstrip("/").rsplit("/", 1)[-1] for path in expand_paths(spark, patterns)})


def read_meter_readings(spark: SparkSession, path: str | Sequence[str], fmt: str = "parquet") -> DataFrame:
    """Meter readings with the declared schema; extra columns are dropped.

    Fails, naming them, if the files lack key columns; other missing columns
    are null.
    """
    raw = read_csv_raw(spark, [path] if isinstance(path, str) else path) if fmt == "csv" else read_parquet_raw(spark, path)
    check_key_columns(raw)
    return align_to_schema(raw, schemas.METER_READINGS)


def read_buildings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Building register: names, area text, campus and coordinates.

    Parquet is read straight with the declared schema (columns matched by
    name), which needs no schema-merging pass.
    """
    if fmt == "csv":
        return align_to_schema(read_csv_raw(spark, [path]), schemas.BUILDING_METADATA)
    return spark.read.schema(schemas.BUILDING_METADATA).parquet(path)


def read_weather(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Hourly weather observations, read like the building register."""
    if fmt == "csv":
        return align_to_schema(read_csv_raw(spark, [path]), schemas.WEATHER_HOURLY)
    return spark.read.schema(schemas.WEATHER_HOURLY).parquet(path)


@dataclass(frozen=True)
class InputPaths:
    """Locations of the three raw inputs."""

    readings: str
    buildings: str
    weather: str

    @classmethod
    def in_folder(cls, folder: str) -> InputPaths:
        """The inputs as ``<folder>/<table>.parquet``."""
        return cls(
            readings=os.path.join(folder, f"{METER_READINGS_TABLE}.parquet"),
            buildings=os.path.join(folder, f"{BUILDING_METADATA_TABLE}.parquet"),
            weather=os.path.join(folder, f"{WEATHER_HOURLY_TABLE}.parquet"),
        )
