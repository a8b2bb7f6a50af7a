"""Storing a stage that several later steps read.

A stage is written once as Parquet and read back. That cuts its lineage, so a
lost executor rereads files instead of recomputing the plan, and the planner
knows the stored size when it chooses between a broadcast and a shuffled join.
Every stage gets a folder of its own, so jobs that run at once never share one
and changed inputs always give new results.

Stages go under the folder named by ``spark.checkpoint.dir``, which the
cluster's machines share; a session that names none uses its warehouse folder.
They are removed when the Python process that wrote them ends, or earlier if
a newer version takes their place (``Rewritten``).
"""

from __future__ import annotations

import atexit
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_written: list[str] = []


def stage_root(spark: SparkSession) -> str:
    """Folder for intermediate tables, shared by the driver and all executors."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{root.rstrip('/')}/stages"


def new_folder(spark: SparkSession, name: str = "stage") -> str:
    """Path of a folder that no other call returns; removed when the process ends."""
    path = f"{stage_root(spark)}/{name}-{uuid.uuid4().hex}"
    if not _written:
        atexit.register(_remove_written)
    _written.append(path)
    return path


def store_stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to a new folder and return the stored rows."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Rewritten:
    """A stage that is written anew in every step of an iteration; only its newest version stays on disk."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = name
        self.path: str | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df``, then remove the version before it, which ``df`` may have read.

        Packed tightly, as the state of an iteration can be larger than its input.
        """
        earlier, self.path = self.path, new_folder(self.spark, self.name)
        df.write.option("compression", "zstd").parquet(self.path)
        if earlier:
            _remove(self.spark.sparkContext, earlier)
            _written.remove(earlier)
        return self.spark.read.schema(df.schema).parquet(self.path)


def _remove_written() -> None:
    context = SparkContext._active_spark_context
    if context is not None and context._jsc is not None:
        for path in _written:
            _remove(context, path)


def _remove(context: SparkContext, path: str) -> None:
    folder = context._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
