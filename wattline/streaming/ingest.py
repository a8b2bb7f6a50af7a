"""Meter files ingested as a stream as they land.

Files dropped into a landing folder are taken oldest first, in micro-batches of
bounded volume. A delivery in many parts thus needs no more batches than one in
a single file, and each batch's fixed costs are paid once for all its parts.
Progress (which files are done) lives in the checkpoint folder, and the
Parquet file sink commits each batch through its own log, so a restart
continues where it stopped and never writes a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattline import schemas
from wattline.operators import cleaning

# Volume of files that a micro-batch takes at most, unless its first file is larger.
BATCH_BYTES = 1 << 30


def landed_columns(spark: SparkSession, landing_dir: str) -> list[str]:
    """Columns present in the files already landed (schemas merged)."""
    return spark.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(landing_dir).columns


def reading_stream(spark: SparkSession, landing_dir: str, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Meter readings of the landing folder as a stream, oldest file first.

    The declared schema is used, so a file without ``meterlabel`` streams
    nulls there. A delivery may be a folder of parts. Before streaming, the landed files are checked for the key
    columns and the job fails naming any that is missing. Files are Parquet;
    ``csv_exports`` turns arriving CSV files into such a folder.
    """
    cleaning.check_key_columns_present(landed_columns(spark, landing_dir))
    return (
        spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger)
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
        .schema(schemas.METER_READINGS)
        .parquet(landing_dir)
        .select(*schemas.METER_READINGS.names)
    )


def start_clean_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    once: bool = True,
    interval: str = "1 minute",
    bytes_per_trigger: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append the clean rows of each landed file to the table at ``table_path``.

    With ``once`` the query processes every file present and stops
    (``availableNow``); otherwise it checks the folder every ``interval``.
    """
    clean = cleaning.clean_readings(reading_stream(spark, landing_dir, bytes_per_trigger))
    writer = (
        clean.writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("meters_clean_ingest")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def stream_clean_readings(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str) -> DataFrame:
    """Ingest every landed file, then return the clean table."""
    start_clean_ingest(spark, landing_dir, table_path, checkpoint_dir, once=True).awaitTermination()
    return spark.read.parquet(table_path)
