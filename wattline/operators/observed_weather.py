"""The weather last observed before each reading, found without sorting the readings.

What was last observed only changes when an observation arrives or becomes too
old. These moments cut time into spans with constant weather. A reading lies in
one span at most, so it is joined to the spans of its hour, like any lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.functions.time import MICROS_PER_HOUR
from wattline.schemas import WEATHER_MEASURES


def weather_spans(weather: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """Spans [``begins``, ``ends``) in epoch microseconds with the weather last observed throughout.

    Every measure is the latest usable one that is at most ``max_age_hours``
    old. Repeated observations count once. The feed has one row per hour, so
    its windows run in one task.
    """
    usable = [F.max(F.when(~F.isnan(measure), F.col(measure))).alias(measure) for measure in WEATHER_MEASURES]
    observed = weather.where("date is not null").groupBy(F.unix_micros("date").alias("begins")).agg(F.max("date").alias("observed_at"), *usable)
    age = max_age_hours * MICROS_PER_HOUR
    expired = observed.select((F.col("begins") + age + 1).alias("begins"))
    moments = observed.select("begins").union(expired).distinct().join(observed, "begins", "left")
    in_order = Window.orderBy("begins")
    return moments.select(
        "begins",
        F.lead("begins").over(in_order).alias("ends"),
        *(F.last(c, ignorenulls=True).over(in_order.rangeBetween(-age, 0)).alias(c) for c in ("observed_at", *WEATHER_MEASURES)),
    ).where("observed_at is not null")


def attach_latest_weather(readings: DataFrame, weather: DataFrame, max_age_hours: int = 3) -> DataFrame:
    """Each reading once, with ``observed_at`` and the measures last observed at its time; null if there are none.

    Only observations at or before ``readingtime`` count.
    """
    hours = F.sequence(F.floor(F.col("begins") / MICROS_PER_HOUR), F.floor((F.col("ends") - 1) / MICROS_PER_HOUR))
    spans = store_stage(weather_spans(weather, max_age_hours).withColumn("of_hour", F.explode(hours)), "weather_spans")
    moment = F.unix_micros("readingtime")
    same = (F.floor(moment / MICROS_PER_HOUR) == F.col("of_hour")) & (moment >= F.col("begins")) & (moment < F.col("ends"))
    return readings.join(spans, same, "left").select(*readings.columns, "observed_at", *WEATHER_MEASURES)
