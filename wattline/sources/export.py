"""CSV and JSON-lines exports of result tables for the web pages.

Timestamps are written as ISO-8601 in UTC whatever the session time zone.
CSV quoting doubles embedded quotes (RFC 4180) rather than using Spark's
default backslash escape, so common CSV readers get the text back intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ISO_UTC_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CSV_FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# An empty field is null and a quoted one is empty text; Spark's reader tells
# them apart only if null has a text of its own.
CSV_READING = CSV_FORMAT | {"nullValue": "\u0001null"}


def export_csv(df: DataFrame, path: str) -> None:
    """One CSV folder with a header row; nulls as empty fields, empty text as a quoted one."""
    (
        df.write.mode("overwrite")
        .options(**CSV_FORMAT)
        .option("timeZone", "UTC")
        .option("timestampFormat", ISO_UTC_TIMESTAMP)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


def export_json(df: DataFrame, path: str) -> None:
    """One JSON-lines folder; null fields are omitted."""
    (
        df.write.mode("overwrite")
        .option("timeZone", "UTC")
        .option("timestampFormat", ISO_UTC_TIMESTAMP)
        .option("dateFormat", "yyyy-MM-dd")
        .json(path)
    )


def export_table(df: DataFrame, path: str, fmt: str) -> None:
    """Export ``df`` to ``path`` as ``csv`` or ``json``."""
    if fmt == "csv":
        export_csv(df, path)
    elif fmt == "json":
        export_json(df, path)
    else:
        raise ValueError(f"unknown export format {fmt!r}; use 'csv' or 'json'")


def read_export(df_schema_source: DataFrame, path: str, fmt: str) -> DataFrame:
    """Read an export back with the schema of the frame that was written."""
    spark = df_schema_source.sparkSession
    reader = spark.read.schema(df_schema_source.schema).option("timeZone", "UTC").option(
        "timestampFormat", ISO_UTC_TIMESTAMP
    )
    if fmt == "csv":
        # Exported text may hold line breaks.
        return reader.options(**CSV_READING, multiLine=True).csv(path)
    return reader.json(path)
