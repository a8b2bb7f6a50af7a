"""The daily usage trend kept current from the reading stream.

Every micro-batch of clean readings is added to the stored running totals
(``merge.merge_batch``), which rewrites only the days it touches. No watermark
is involved, so a reading that arrives months late still updates its day. The
trend is published together with the number of its last batch: a batch
replayed after a stop is either skipped or merged for the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattline.streaming import merge
from wattline.streaming.ingest import BATCH_BYTES, reading_stream


def _merge_batches(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        merge.merge_batch(batch.sparkSession, batch, batch_id, table_path)

    return write


def start_daily_trend(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    once: bool = True,
    interval: str = "1 minute",
    bytes_per_trigger: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start the daily-trend query; without ``once`` it polls every ``interval``.

    ``table_path`` and ``checkpoint_dir`` belong together: start both anew or neither.
    """
    writer = (
        reading_stream(spark, landing_dir, bytes_per_trigger)
        .writeStream.foreachBatch(_merge_batches(table_path))
        .option("checkpointLocation", checkpoint_dir)
        .queryName("daily_trend_stream")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def stream_daily_trend(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str) -> DataFrame:
    """Process every landed file, then return the stored daily trend."""
    start_daily_trend(spark, landing_dir, table_path, checkpoint_dir, once=True).awaitTermination()
    return merge.read_daily_trend(spark, table_path)
