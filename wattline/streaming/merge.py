"""Trends kept up to date by adding new readings to running totals.

The stored trends hold one running total per key. New readings are first added
up on their own, then added to the totals of the days and months they fall in;
only those are read and rewritten. Late and resent readings therefore update
the days they belong to, and the hundredth batch costs no more than the tenth.

All tables of a merge are published together with a note of what was merged. A
merge that stops earlier has changed nothing and is simply run again; one that
was published is recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.functions.time import utc_date
from wattline.operators import cleaning, trends
from wattline.sources.tables import TableStore

KEY = ("sitename", "utility")
# Parts of the stored trends, as text: the UTC day or the first day of the UTC month.
PART = "period"
LAST_BATCH = "last_batch"


def _sums() -> list[Column]:
    return [F.sum("total_usage").alias("total_usage"), F.sum("n_readings").alias("n_readings")]


def _add_to_totals(store: TableStore, name: str, added: DataFrame, time: str) -> tuple[DataFrame, DataFrame]:
    """Add usage and readings per ``time`` and key to table ``name``; returns the totals of the periods touched, before and after."""
    added = added.withColumn(PART, utc_date(F.col(time)).cast("string"))
    periods = [row[0] for row in added.select(PART).distinct().collect()]
    before = store.read(name, periods) if store.exists(name) else added.limit(0)
    return before, store.write(before.unionByName(added).groupBy(time, *KEY, PART).agg(*_sums()), name, PART, periods)


def merge_batch(spark: SparkSession, readings: DataFrame, batch: int, root: str) -> bool:
    """Add a numbered batch to the daily trend under ``root``; returns False if it was merged before.

    Batches come in rising order, so the last number is all there is to remember.
    """
    with TableStore(spark, root) as store:
        if batch <= store.facts.get(LAST_BATCH, -1):
            return False
        _add_to_totals(store, "daily_trend", store_stage(trends.daily_trend(cleaning.trend_readings(readings))), "day")
        store.facts[LAST_BATCH] = batch
    return True


def merge_delivery(spark: SparkSession, readings: DataFrame, name: str, root: str) -> bool:
    """Add a delivered file to the daily, monthly and hourly trends; returns False if it was merged before.

    ``trend_changes`` keeps what each delivery did to the monthly trend: usage
    and readings per month, site and utility before and after it, and whether
    the row had been published already (``restated``).
    """
    with TableStore(spark, root) as store:
        if name in store.parts("trend_changes"):
            return False
        counted = cleaning.trend_readings(readings)
        daily = store_stage(trends.daily_trend(counted))
        monthly = store_stage(trends.monthly_trend(daily))
        _add_to_totals(store, "daily_trend", daily, "day")
        before, after = _add_to_totals(store, "monthly_trend", monthly, "month")
        hourly = trends.hourly_trend(counted)
        if store.exists("hourly_trend"):
            hourly = hourly.union(store.read("hourly_trend")).groupBy("hour").agg(F.sum("total_energy").alias("total_energy"))
        store.write(hourly, "hourly_trend")
        store.write(_changes(name, monthly, before, after), "trend_changes", "source_file", [name] if not monthly.isEmpty() else [])
    return True


def _changes(name: str, added: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    key = ["month", *KEY]

    def totals(monthly: DataFrame, when: str) -> DataFrame:
        return monthly.select(*key, F.col("total_usage").alias(f"usage_{when}"), F.col("n_readings").alias(f"readings_{when}"))

    return (
        added.select(*key)
        .join(totals(after, "after"), key)
        .join(totals(before, "before"), key, "left")
        .select(
            F.lit(name).alias("source_file"),
            *key,
            "usage_before",
            F.coalesce("readings_before", F.lit(0)).alias("readings_before"),
            "usage_after",
            "readings_after",
            F.col("readings_before").isNotNull().alias("restated"),
        )
    )


def _merge_files(spark: SparkSession, readings: DataFrame, root: str) -> TableStore:
    """Merge the files of ``readings`` one by one, in the order of their names."""
    for row in readings.select("source_file").distinct().orderBy("source_file").collect():
        merge_delivery(spark, readings.where(F.col("source_file") == row.source_file), row.source_file, root)
    return TableStore(spark, root)


def read_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """The daily trend as last published; no rows if nothing was."""
    store = TableStore(spark, root)
    if not store.exists("daily_trend"):
        return spark.createDataFrame([], "day timestamp, sitename string, utility string, total_usage double, n_readings bigint")
    return store.read("daily_trend").drop(PART)


def upsert_daily_trend(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Merge every delivered file of ``readings`` in turn; returns the daily trend."""
    _merge_files(spark, readings, root)
    return read_daily_trend(spark, root)


def refresh_after_delivery(spark: SparkSession, readings: DataFrame, root: str) -> DataFrame:
    """Merge every delivered file of ``readings`` in turn; returns what each did to months published earlier."""
    return _merge_files(spark, readings, root).read("trend_changes")
