"""Stored tables that change together, and keep a bounded number of folders.

A run writes its tables into spare folders and then publishes them: one small
file, replaced in a single step, says which folders hold each table. Readers
therefore see all tables of a run or none, and a run that stops leaves the
published ones as they were.

Each table, or each part of a partitioned one, owns ``SLOTS`` folders and uses
them in turn. A write overwrites the folder that has been out of use longest, so
earlier versions need no clean-up, and readers keep their version until two more
runs have been published. Let one run at a time write under the same root.

Without a root, a store gets a new folder in the session's warehouse, so jobs
that run at once never touch each other's files. The catalog table
``wattline.<name>`` points at the newest published version of an unpartitioned
table. The storage must replace a file atomically by renaming, as HDFS, ABFS
and local disks do.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_NAMESPACE = "wattline"
SLOTS = 3
_SLOT = "slot"


def new_root(spark: SparkSession, namespace: str = DEFAULT_NAMESPACE) -> str:
    """A folder in the warehouse that no other store uses."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + f"/{namespace}.db/run-{uuid.uuid4().hex}"


class TableStore:
    """Named tables under one root.

    As a context manager, a store publishes what was written when the block
    ends, and nothing if it fails::

        with TableStore(spark, "/warehouse/energy") as store:
            store.write(daily, "daily_trend")
            store.write(monthly, "monthly_trend")
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_root(spark)).rstrip("/")
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_published.json")
        self._files = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._published = self._load()
        self._changed: dict[str, dict] = {}
        self.facts: dict = self._published["facts"]

    def __enter__(self) -> TableStore:
        return self

    def __exit__(self, kind, *_) -> None:
        if kind is None:
            self.publish()

    def _entry(self, name: str) -> dict | None:
        return self._changed.get(name) or self._published["tables"].get(name)

    def exists(self, name: str) -> bool:
        return self._entry(name) is not None

    def parts(self, name: str) -> set[str]:
        """Values of the partition column for which the table has rows."""
        return set(self._entry(name)["slots"]) if self.exists(name) else set()

    def write(self, df: DataFrame, name: str, by: str | None = None, parts: Collection[str] | None = None) -> DataFrame:
        """Replace table ``name`` with ``df`` and return the stored rows; readers see them once published.

        With ``by``, a text column of few values, only the parts that occur in
        ``df`` are replaced and returned, each written by one task; name them as
        ``parts`` if they are known. ``df`` may read the table's published version.
        """
        before = self._published["tables"].get(name, {"slots": {}})["slots"]
        entry = {"schema": df.schema.jsonValue(), "by": by, "slots": {}}
        if by is None:
            entry["slots"][""] = slot = _next(before.get(""))
            df.write.mode("overwrite").parquet(f"{self.root}/{name}/{_SLOT}={slot}")
            self._changed[name] = entry
            return self.read(name)
        touched = [row[0] for row in df.select(by).distinct().collect()] if parts is None else parts
        slots = {part: _next(before.get(part)) for part in touched}
        if touched:
            slot = F.create_map(*(F.lit(x) for pair in slots.items() for x in pair))[F.col(by)]
            (
                df.withColumn(_SLOT, slot)
                .repartition(by)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(by, _SLOT)
                .parquet(f"{self.root}/{name}")
            )
        entry["slots"] = {**before, **slots}
        self._changed[name] = entry
        return self.read(name, touched)

    def read(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """The table as this store wrote it, or else as published; optionally only some parts of it."""
        entry = self._entry(name)
        if entry is None:
            raise ValueError(f"no table {name!r} under {self.root}")
        schema, by = T.StructType.fromJson(entry["schema"]), entry["by"]
        if by is None:
            return self.spark.read.schema(schema).parquet(self._folder(name, entry))
        wanted: dict[int, list[str]] = {}
        for part, slot in entry["slots"].items():
            if parts is None or part in parts:
                wanted.setdefault(slot, []).append(part)
        if not wanted:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(_SLOT, T.IntegerType())]))
        current = F.lit(False)
        for slot, members in wanted.items():
            current |= (F.col(_SLOT) == slot) & F.col(by).isin(members)
        return stored.parquet(f"{self.root}/{name}").where(current).select(*schema.names)

    def publish(self) -> None:
        """Switch readers to everything written so far and to the present ``facts``, in one step."""
        self._published = {"tables": self._published["tables"] | self._changed, "facts": self.facts}
        self._replace(json.dumps(self._published))
        changed, self._changed = self._changed, {}
        for name, entry in changed.items():
            if entry["by"] is None:
                point_catalog_table(self.read(name), name, self._folder(name, entry))

    def _folder(self, name: str, entry: dict) -> str:
        return f"{self.root}/{name}/{_SLOT}={entry['slots']['']}"

    def _load(self) -> dict:
        if not self._files.exists(self._path):
            return {"tables": {}, "facts": {}}
        stream = self._files.open(self._path)
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def _replace(self, text: str) -> None:
        """Write the new state beside the old one, then rename it over that."""
        context = self.spark.sparkContext
        hadoop = context._jvm.org.apache.hadoop.fs
        draft = hadoop.Path(f"{self.root}/_draft-{uuid.uuid4().hex}.json")
        stream = self._files.create(draft, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        overwrite = context._gateway.new_array(hadoop.Options.Rename, 1)
        overwrite[0] = hadoop.Options.Rename.OVERWRITE
        target = self._files.makeQualified(self._path)
        hadoop.FileContext.getFileContext(target.toUri(), context._jsc.hadoopConfiguration()).rename(
            self._files.makeQualified(draft), target, overwrite
        )


def _next(slot: int | None) -> int:
    return 0 if slot is None else (slot + 1) % SLOTS


def point_catalog_table(stored: DataFrame, name: str, path: str) -> None:
    """Let the catalog table ``wattline.<name>`` read the Parquet files at ``path``."""
    spark = stored.sparkSession
    table = f"{DEFAULT_NAMESPACE}.{name}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DEFAULT_NAMESPACE}")
    if spark.catalog.tableExists(table) and spark.table(table).schema != stored.schema:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
