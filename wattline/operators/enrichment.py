"""Linking readings to the building register and to hourly weather.

A reading's site name is compared with three names of every building record.
Written as ``site_key = k1 OR site_key = k2 OR site_key = k3`` this can only be
planned as a nested-loop join. Instead each building record is exploded into
its distinct keys, which turns the match into one equi-join (hash or
sort-merge) with the same rows: a record whose three names are equal still
yields one row per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.functions.numeric import positive_area
from wattline.functions.stages import store_stage
from wattline.functions.text import name_key, strict_name_key
from wattline.functions.time import in_period, utc_hour_start
from wattline.operators.cleaning import PERIOD_END, PERIOD_START, filter_period, standardize_readings
from wattline.schemas import WEATHER_MEASURES

BUILDING_COLUMNS = ("buildingname", "formalname", "alsoknownas", "grossarea", "campusname", "latitude", "longitude")
BUILDING_KEY_COLUMNS = ("building_name_key", "formal_name_key", "aka_name_key")

ENRICHED_COLUMNS = (
    "meterid", "siteid", "sitename", "utility", "readingtime", "readingvalue", "readingunits",
    "year", "month", "source_file", "meterlabel", "ts", "date", "hour_ts", "site_name_key",
    *BUILDING_COLUMNS, *BUILDING_KEY_COLUMNS,
    "weather_ts", *WEATHER_MEASURES, "weather_latitude", "weather_longitude",
)


def _key_fn(strict: bool):
    return strict_name_key if strict else name_key


def add_site_key(readings: DataFrame, strict: bool = False) -> DataFrame:
    """Adds ``site_name_key`` from ``sitename``."""
    return readings.withColumn("site_name_key", _key_fn(strict)(F.col("sitename")))


def add_building_keys(buildings: DataFrame, strict: bool = False) -> DataFrame:
    """Adds the keys of the common, formal and alias names."""
    key = _key_fn(strict)
    return buildings.withColumns(
        {
            "building_name_key": key(F.col("buildingname")),
            "formal_name_key": key(F.col("formalname")),
            "aka_name_key": key(F.col("alsoknownas")),
        }
    )


def building_key_index(buildings: DataFrame, strict: bool = False) -> DataFrame:
    """One row per (building record, distinct non-null key) as ``match_key``.

    Repeated keys are removed within a record only, so two records sharing an
    alias both stay and both match.
    """
    keyed = add_building_keys(buildings, strict)
    keys = F.array_distinct(F.array(*[F.col(k) for k in BUILDING_KEY_COLUMNS]))
    # A plain filter rather than a lambda over the array: plans with lambda
    # variables cannot share exchanges, so every reuse would rescan the inputs.
    return keyed.withColumn("match_key", F.explode(keys)).filter(F.col("match_key").isNotNull())


def prepare_weather(raw: DataFrame, unique: bool = False) -> DataFrame:
    """Weather keyed by the hour of its observation, renamed for the join.

    With ``unique`` each hour keeps one observation (the latest, then the
    greatest measures), so an hour delivered twice no longer doubles readings.
    """
    hourly = (
        raw.withColumnsRenamed(
            {"date": "weather_ts", "latitude": "weather_latitude", "longitude": "weather_longitude"}
        )
        .withColumn("hour_ts", utc_hour_start(F.col("weather_ts")))
        .drop("partition_0")
    )
    if not unique:
        return hourly
    fields = [c for c in hourly.columns if c != "hour_ts"]
    best = hourly.groupBy("hour_ts").agg(F.max(F.struct(*fields)).alias("_w"))
    return best.select(*[F.col(f"_w.{c}").alias(c) for c in fields], "hour_ts")


def attach_weather(readings: DataFrame, weather: DataFrame) -> DataFrame:
    """Left equi-join on the exact hour; a missing hour gives null measures."""
    return readings.join(weather, "hour_ts", "left")


def site_index(sites: DataFrame, buildings: DataFrame, strict: bool = False, unique: bool = False) -> DataFrame:
    """Each distinct site name with its key and every building record it matches.

    A site without a match keeps one row with null building columns. Keys are
    computed once per site name here rather than once per reading. With
    ``unique`` a site keeps only its greatest matching record (by name, then
    the other columns), so a shared alias no longer doubles its readings.
    """
    keyed = add_site_key(sites.select("sitename").distinct(), strict)
    index = building_key_index(buildings, strict)
    matched = keyed.join(index, keyed["site_name_key"] == index["match_key"], "left").drop("match_key")
    if not unique:
        return matched
    record = [*BUILDING_COLUMNS, *BUILDING_KEY_COLUMNS]
    best = matched.groupBy("sitename", "site_name_key").agg(F.max(F.struct(*record)).alias("_r"))
    return best.select("sitename", "site_name_key", *[F.col(f"_r.{c}").alias(c) for c in record])


def match_buildings(
    readings: DataFrame,
    buildings: DataFrame,
    strict: bool = False,
    sites: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Each reading once per building record its site name matches, or once with nulls.

    The match is resolved on the distinct site names (``sites``, or those of
    ``readings``) and joined back on the exact name, so the rows are those of
    a left join on "site key equals any of the record's keys". The matches are
    stored first, so the planner knows their size when it picks the join.
    """
    names = sites if sites is not None else readings.select("sitename")
    return readings.join(store_stage(site_index(names, buildings, strict, unique)), "sitename", "left")


def enrich_readings(
    raw_readings: DataFrame,
    buildings: DataFrame,
    weather: DataFrame,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
    strict: bool = False,
    sites: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Readings of the period matched to building records and to weather.

    ``sites`` may pass the distinct site names of the period when they are
    already at hand; otherwise they are aggregated from the readings. By
    default every matching record and weather row yields a row; ``unique``
    keeps one of each per reading.

    The name match is resolved per distinct site name (a small table) and the
    readings are joined to it on the exact site name, so no reading pays for
    the name normalisation. The period filter is applied to the raw reading
    time first, so it reaches the Parquet scan. The planner broadcasts each of
    the two small sides if its stored size allows; otherwise it plans a
    shuffled join, where adaptive execution splits a site holding a large
    share of the readings.
    """
    period = filter_period(raw_readings, "readingtime", start, end)
    readings = standardize_readings(period)
    matched = match_buildings(readings, buildings, strict, sites if sites is not None else period, unique)
    return attach_weather(matched, prepare_weather(weather, unique)).select(*ENRICHED_COLUMNS)


def matched_usage(
    readings: DataFrame, site_records: DataFrame, weather: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Usage and row counts of the enriched table per site, building record and utility.

    ``readings`` are raw readings, ``site_records`` the result of
    ``site_index`` and ``weather`` that of ``prepare_weather``. Readings are
    added up per site, utility and hour before the joins. An hour delivered
    twice and a site with several records count as often as they do in the
    enriched table. Adds ``usage`` and ``readings`` to the columns of
    ``site_records`` and ``utility``.
    """
    hourly = (
        standardize_readings(filter_period(readings, "readingtime", start, end))
        .groupBy("sitename", "utility", "hour_ts")
        .agg(F.sum("readingvalue").alias("usage"), F.count(F.lit(1)).alias("readings"))
    )
    hours = weather.groupBy("hour_ts").agg(F.count(F.lit(1)).alias("times"))
    times = F.coalesce("times", F.lit(1))
    per_site = (
        hourly.join(hours, "hour_ts", "left")
        .groupBy("sitename", "utility")
        .agg(F.sum(F.col("usage") * times).alias("usage"), F.sum(F.col("readings") * times).alias("readings"))
    )
    return per_site.join(site_records, "sitename", "left")


def period_site_names(raw_readings: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Distinct site names of readings in the period (null included).

    These are exactly the site names of the enriched table: the joins there
    never add or remove a site. Aggregating first lets site-level questions
    skip the reading-by-building join entirely.
    """
    return filter_period(raw_readings, "readingtime", start, end).select("sitename").distinct()


def site_building_matches(sites: DataFrame, buildings: DataFrame, strict: bool = False) -> DataFrame:
    """Each site name paired with every building record it matches by name key."""
    keyed = add_site_key(sites, strict)
    index = building_key_index(buildings, strict)
    return keyed.join(index, keyed["site_name_key"] == index["match_key"], "inner").drop("match_key")


def building_dimension(matches: DataFrame) -> DataFrame:
    """One row per site with its largest positive floor area and campus.

    ``matches`` holds site names with their matched building records. Areas
    that are unreadable, zero or negative are dropped before choosing, so a
    site never loses its area by chance. Among records with the largest area
    the greatest non-null campus wins. Sites without any area are absent.
    """
    with_area = matches.withColumn("area", positive_area(F.col("grossarea"))).filter(F.col("area").isNotNull())
    best = F.max(F.struct(F.col("area"), F.col("campusname")))
    return (
        with_area.groupBy("sitename")
        .agg(best.alias("best"))
        .select("sitename", F.col("best.area").alias("square_meters"), F.col("best.campusname").alias("campusname"))
    )


def join_coverage(
    raw_readings: DataFrame,
    buildings: DataFrame,
    weather: DataFrame,
    start: str = PERIOD_START,
    end: str = PERIOD_END,
) -> DataFrame:
    """Share of period readings with a building match and with a weather hour.

    Each reading counts once however many records it matches. Readings are
    counted per site name and hour first; the joins then see only those counts.
    """
    matched_keys = building_key_index(buildings).select(F.col("match_key").alias("site_name_key")).distinct()
    site_flags = (
        add_site_key(raw_readings.select("sitename").distinct())
        .join(matched_keys.withColumn("has_building", F.lit(True)), "site_name_key", "left")
        .select("sitename", "has_building")
    )
    weather_hours = weather.select(utc_hour_start(F.col("date")).alias("hour_ts")).distinct()
    weather_hours = weather_hours.withColumn("has_weather", F.lit(True))

    counted = raw_readings.groupBy(
        "sitename",
        utc_hour_start(F.col("readingtime")).alias("hour_ts"),
        F.coalesce(in_period(F.col("readingtime"), start, end), F.lit(False)).alias("in_period"),
    ).agg(F.count(F.lit(1)).alias("n"))
    flagged = counted.join(store_stage(site_flags), "sitename", "left").join(weather_hours, "hour_ts", "left")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    totals = flagged.agg(
        total(F.lit(True)).alias("n_readings"),
        total(F.col("hour_ts").isNull()).alias("null_timestamps"),
        total(F.col("in_period")).alias("n_in_period"),
        total(F.col("in_period") & F.col("has_building")).alias("n_building"),
        total(F.col("in_period") & F.col("has_weather")).alias("n_weather"),
    )

    def pct(c: str):
        return F.when(F.col("n_in_period") > 0, F.lit(100.0) * F.col(c) / F.col("n_in_period"))

    return totals.select(
        "n_readings",
        "null_timestamps",
        "n_in_period",
        pct("n_building").alias("pct_building_matched"),
        pct("n_weather").alias("pct_weather_matched"),
    )


def reading_timeline(enriched: DataFrame) -> DataFrame:
    """The enriched readings' time, meter, building and weather columns by time.

    Meter and site break ties, so that the sort can split an hour's readings
    over tasks.
    """
    return enriched.select(
        "ts", "hour_ts", "date", "meterid", "siteid", "sitename", "utility", "readingvalue", "readingunits",
        "buildingname", "campusname", "grossarea", "latitude", "longitude", "temperature_2m",
        "relative_humidity_2m", "precipitation", "wind_speed_10m", "cloud_cover", "apparent_temperature",
    ).orderBy("ts", "meterid", "sitename")
