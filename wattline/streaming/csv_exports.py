"""CSV exports loaded while they arrive, each file by its own header.

A stream that reads CSV itself applies one header to all files. Here the stream
only notices which files are new; every batch then reads its files as the batch
loader does: by column name, whatever their order, and in splits. The loaded
readings form a Parquet folder that the other streaming jobs can watch.

The checkpoint keeps which files are done. Each batch fills a folder named by
its number, and a batch repeated after a stop leaves a finished folder alone,
so no row is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattline import schemas
from wattline.sources.readers import align_to_schema, read_csv_files

# Columns of Spark's file listing; the content is never read, as only paths are selected.
_ARRIVALS = "path string, modificationTime timestamp, length long, content binary"


def _delivery_name(path: str, landing: str) -> str:
    """The file's name, or that of the folder in ``landing`` that holds it as one of its parts."""
    return path.split(f"{landing}/", 1)[1].split("/", 1)[0]


def _load_batches(landing: str, table_path: str):
    def load(arrived: DataFrame, batch_id: int) -> None:
        spark = arrived.sparkSession
        jvm = spark.sparkContext._jvm
        target = f"{table_path}/batch={batch_id}"
        finished = jvm.org.apache.hadoop.fs.Path(f"{target}/_SUCCESS")
        files = {row.path: _delivery_name(row.path, landing) for row in arrived.select("path").collect()}
        if files and not finished.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(finished):
            readings = align_to_schema(read_csv_files(spark, files), schemas.METER_READINGS)
            readings.write.mode("overwrite").parquet(target)

    return load


def start_csv_load(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_dir: str,
    once: bool = True,
    interval: str = "1 minute",
    files_per_trigger: int = 32,
) -> StreamingQuery:
    """Load every CSV file that arrives in ``landing_dir``; without ``once`` look again every ``interval``.

    A delivery is one file, or a folder of parts that each have the header. Its
    name becomes ``source_file``. A column that a file lacks is null for its
    rows, and so are values that cannot be read.
    """
    landing = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing_dir).toUri().getPath()
    arrivals = (
        spark.readStream.format("binaryFile")
        .schema(_ARRIVALS)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_trigger)
        .load(landing_dir)
        .select("path")
    )
    writer = (
        arrivals.writeStream.foreachBatch(_load_batches(landing, table_path.rstrip("/")))
        .option("checkpointLocation", checkpoint_dir)
        .queryName("csv_exports")
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def stream_csv_exports(spark: SparkSession, landing_dir: str, table_path: str, checkpoint_dir: str) -> DataFrame:
    """Load every file present, then return all readings loaded so far."""
    start_csv_load(spark, landing_dir, table_path, checkpoint_dir).awaitTermination()
    return spark.read.schema(schemas.METER_READINGS).parquet(table_path).select(*schemas.METER_READINGS.names)
