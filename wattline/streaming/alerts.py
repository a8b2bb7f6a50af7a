"""Alerts on streamed readings far above their site's usual level.

The baseline per (site, utility) is computed once, as a batch, over the whole
period and held fixed. Each streamed reading is joined to it (a stream-static
join: the baselines are broadcast when their size is checked to be small) and
kept when it exceeds ``factor`` x baseline. The Parquet file sink with a
checkpoint appends every alert exactly once, including after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattline.functions.stages import store_stage
from wattline.operators import cleaning, insights
from wattline.streaming.ingest import BATCH_BYTES, reading_stream


def start_usage_alerts(
    spark: SparkSession,
    landing_dir: str,
    baselines: DataFrame,
    alerts_path: str,
    checkpoint_dir: str,
    factor: float = 1.5,
    once: bool = True,
    interval: str = "1 minute",
    bytes_per_trigger: int = BATCH_BYTES,
) -> StreamingQuery:
    """Start the alert query; ``baselines`` has sitename, utility, baseline_value."""
    readings = cleaning.trend_readings(reading_stream(spark, landing_dir, bytes_per_trigger))
    alerts = insights.baseline_alerts(readings, baselines, factor)
    writer = (
        alerts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", alerts_path)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("usage_alerts")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def stream_usage_alerts(
    spark: SparkSession,
    landing_dir: str,
    history: DataFrame,
    alerts_path: str,
    checkpoint_dir: str,
    factor: float = 1.5,
) -> DataFrame:
    """Baselines from ``history`` (raw readings of the period), alerts from the stream."""
    baselines = store_stage(insights.site_utility_baselines(cleaning.trend_readings(history)))
    start_usage_alerts(spark, landing_dir, baselines, alerts_path, checkpoint_dir, factor).awaitTermination()
    return spark.read.parquet(alerts_path)
