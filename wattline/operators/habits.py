"""What is usual for each building: energy of the days ahead, and the course of a day."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.functions.time import date_start, utc_date, utc_hour_of_day

SERIES = ("buildingname", "utility")
HOURS = 24
_TRIES = 5


def _weekend(day: Column) -> Column:
    return F.weekday(utc_date(day)) >= 5


def forecast_energy(daily: DataFrame, first_day: str, days: int = 7, history_days: int = 28) -> DataFrame:
    """Energy expected on each of ``days`` days from ``first_day``, beside what was used then and a week earlier.

    Expected is the median of the last four weeks over days of the same kind,
    Monday to Friday or weekend. It follows the season, while gaps and spikes of
    single days hardly move it; repeating last week repeats them. Where a kind
    of day is missing, all days of those weeks count, then all earlier ones.
    Only energy used before ``first_day`` enters a forecast.
    """
    first = F.to_date(F.lit(first_day))
    date, used = utc_date(F.col("day")), F.col("energy_kwh")
    recent = date >= F.date_sub(first, history_days)
    usual = (
        daily.where(date < first)
        .groupBy(*SERIES)
        .agg(
            F.median(F.when(recent & ~_weekend(F.col("day")), used)).alias("weekday_kwh"),
            F.median(F.when(recent & _weekend(F.col("day")), used)).alias("weekend_kwh"),
            F.median(F.when(recent, used)).alias("recent_kwh"),
            F.median(used).alias("any_kwh"),
        )
        .where("any_kwh is not null")
    )
    ahead = usual.withColumn("date", F.explode(F.sequence(first, F.date_add(first, days - 1)))).withColumn("day", date_start(F.col("date")))
    of_kind = F.when(_weekend(F.col("day")), F.col("weekend_kwh")).otherwise(F.col("weekday_kwh"))

    def energy(name: str, later: int) -> DataFrame:
        return daily.select(*SERIES, date_start(F.date_add(date, later)).alias("day"), used.alias(name))

    return (
        ahead.select(*SERIES, "day", F.coalesce(of_kind, "recent_kwh", "any_kwh").alias("forecast_kwh"))
        .join(energy("actual_kwh", 0), [*SERIES, "day"], "left")
        .join(energy("last_week_kwh", 7), [*SERIES, "day"], "left")
    )


def daily_shapes(demand: DataFrame) -> DataFrame:
    """The usual course of a day per building and utility: 24 hourly levels, divided by their mean.

    A level is the median over all days. Series that lack an hour of day, or
    whose mean level is not above zero, have no shape.
    """
    levels = demand.groupBy(*SERIES, utc_hour_of_day(F.col("hour")).alias("at")).agg(F.median("demand_kwh").alias("level"))
    courses = levels.groupBy(*SERIES).agg(
        F.count("level").alias("hours"), F.avg("level").alias("mean"), F.sort_array(F.collect_list(F.struct("at", "level"))).alias("course")
    )
    return courses.where((F.col("hours") == HOURS) & (F.col("mean") > 0)).select(
        *SERIES, F.transform("course", lambda hour: hour.level / F.col("mean")).alias("shape")
    )


def load_shape_groups(demand: DataFrame, groups: int = 5) -> DataFrame:
    """Series grouped by the shape of their day, whatever their size, with the distance to the group's mean shape.

    Groups are numbered from 1. There are fewer only if fewer shapes differ.
    """
    shapes = store_stage(daily_shapes(demand), "shapes").withColumn("features", array_to_vector("shape"))
    different = shapes.select("shape").distinct().limit(groups).count()
    if not different:
        return shapes.select(*SERIES, "shape", F.lit(None).cast("int").alias("group_id"), F.lit(None).cast("double").alias("distance"))
    if different == 1:
        grouped = shapes.withColumn("group_id", F.lit(1))
    else:
        grouped = _grouped(shapes, different)
    centres = grouped.groupBy("group_id").agg(vector_to_array(Summarizer.mean(F.col("features"))).alias("centre"))
    gaps = F.zip_with("shape", "centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap))
    return grouped.join(F.broadcast(centres), "group_id").select(*SERIES, "shape", "group_id", distance.alias("distance"))


def _grouped(shapes: DataFrame, groups: int) -> DataFrame:
    """Run k-means until no group moves; start anew in the rare case that one ends empty."""
    for seed in range(_TRIES):
        model = KMeans(k=groups, maxIter=200, tol=0.0, seed=seed).fit(shapes)
        grouped = store_stage(model.transform(shapes).withColumn("group_id", F.col("prediction") + 1).drop("prediction", "features"), "grouped")
        if grouped.select("group_id").distinct().count() == groups:
            break
    return grouped.withColumn("features", array_to_vector("shape"))
