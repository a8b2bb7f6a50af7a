"""Readings of both meter feeds, settled to one per meter and time, and what follows from them.

Monthly files resend, correct and repeat readings, and some meters report an
ever-growing register instead of hourly use. Settling keeps the last delivered
value of each reading; register states then become use; and the meter
directory turns use into kWh per building, so that utilities can be added and
compared. Windows run per meter, whose readings are bounded by the period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numeric import positive_area, safe_div
from wattline.functions.stages import store_stage
from wattline.functions.time import MICROS_PER_HOUR, in_period, utc_date, utc_day_start, utc_hour_of_day, utc_hour_start, utc_month_start
from wattline.operators.cleaning import PERIOD_END, PERIOD_START

OVERNIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
# A normal site's use drops overnight by at least this percentage of its peak.
LEAST_DROP_PCT = 30.0
# Heating is needed on days colder than this, in deg C.
HEATING_BELOW = 18.0


def _usable_value() -> Column:
    return F.col("readingvalue").isNotNull() & ~F.isnan("readingvalue")


def _hours(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_HOUR))


def settle_readings(deliveries: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """One reading per meter and time: the value in the last file that delivered it.

    Rows without a usable value or outside the period are ignored. If the last
    file gives several values, the largest counts. ``corrected`` tells whether
    the delivered values differ, ``n_rows`` how many rows delivered the reading.
    """
    valid = deliveries.where(in_period(F.col("readingtime"), start, end) & _usable_value())
    last = F.max(F.struct("source_file", "readingvalue"))
    return (
        valid.groupBy("meterid", "readingtime")
        .agg(
            last.alias("last"),
            F.count(F.lit(1)).alias("n_rows"),
            (F.min("readingvalue") < F.max("readingvalue")).alias("corrected"),
            F.max("sitename").alias("sitename"),
            F.max("utility").alias("utility"),
        )
        .select("meterid", "readingtime", "last.readingvalue", "last.source_file", "n_rows", "corrected", "sitename", "utility")
    )


def rejected_readings(deliveries: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Delivered rows that settling ignores, with ``reason``: no time, no usable value, or outside the period."""
    reason = (
        F.when(F.col("readingtime").isNull(), "time")
        .when(~_usable_value(), "value")
        .when(~in_period(F.col("readingtime"), start, end), "period")
    )
    return deliveries.withColumn("reason", reason).where(F.col("reason").isNotNull())


def register_usage(settled: DataFrame, directory: DataFrame) -> DataFrame:
    """Use between consecutive readings of meters that report a growing register.

    Readings of zero or less are communication faults and are skipped. A
    register that fell was exchanged or reset: its use is null. The first
    reading of a meter gives no row.
    """
    registers = _register_meters(directory)
    by_time = Window.partitionBy("meterid").orderBy("readingtime")
    change = F.col("readingvalue") - F.col("previous_value")
    return (
        settled.where("readingvalue > 0")
        .join(registers, "meterid")
        .select(
            "meterid",
            "readingtime",
            F.lag("readingtime").over(by_time).alias("previous_readingtime"),
            "readingvalue",
            F.lag("readingvalue").over(by_time).alias("previous_value"),
        )
        .where(F.col("previous_readingtime").isNotNull())
        .select(
            "meterid",
            "readingtime",
            "previous_readingtime",
            F.when(change >= 0, change).alias("usage"),
            _hours(F.col("previous_readingtime"), F.col("readingtime")).alias("hours"),
        )
        .withColumn("usage_per_hour", F.col("usage") / F.col("hours"))
    )


def assigned_meters(directory: DataFrame) -> DataFrame:
    """Directory entries that say where a meter belongs and how to convert its use to kWh."""
    return directory.dropna(subset=["buildingname", "utility", "kwh_per_unit"]).where(F.col("readingkind").isin("interval", "register"))


def unassigned_meters(settled: DataFrame, directory: DataFrame) -> DataFrame:
    """Meters with settled readings whose energy can't be given to a building, with their number of readings."""
    meters = settled.groupBy("meterid").agg(F.count(F.lit(1)).alias("n_readings"))
    return meters.join(assigned_meters(directory), "meterid", "left_anti")


def metered_energy(settled: DataFrame, directory: DataFrame) -> DataFrame:
    """Energy of each reading in kWh, with its meter's building and utility.

    ``energy_kwh`` is the use since the previous reading, ``demand_kwh`` the
    use per hour; they differ only for register meters with gaps.
    """
    meters = assigned_meters(directory).select("meterid", "buildingname", "utility", "kwh_per_unit", "readingkind")
    interval = settled.select("meterid", "readingtime", F.col("readingvalue").alias("usage"), F.col("readingvalue").alias("usage_per_hour"))
    register = register_usage(settled, directory).where(F.col("usage").isNotNull()).select(interval.columns)

    def of(uses: DataFrame, kind: str) -> DataFrame:
        return uses.join(meters.where(F.col("readingkind") == kind), "meterid")

    return of(interval, "interval").unionByName(of(register, "register")).select(
        "meterid",
        "readingtime",
        "buildingname",
        "utility",
        (F.col("usage") * F.col("kwh_per_unit")).alias("energy_kwh"),
        (F.col("usage_per_hour") * F.col("kwh_per_unit")).alias("demand_kwh"),
    )


def building_energy(energy: DataFrame, buildings: DataFrame) -> DataFrame:
    """Daily energy per building and utility in kWh, and per square metre where the area is known."""
    areas = buildings.groupBy("buildingname").agg(F.max(positive_area(F.col("grossarea"))).alias("square_meters"))
    daily = energy.groupBy(utc_day_start(F.col("readingtime")).alias("day"), "buildingname", "utility").agg(
        F.sum("energy_kwh").alias("energy_kwh"), F.countDistinct("meterid").alias("n_meters")
    )
    return daily.join(areas, "buildingname", "left").select(
        "day", "buildingname", "utility", "energy_kwh", "n_meters", "square_meters", (F.col("energy_kwh") / F.col("square_meters")).alias("kwh_per_sqm")
    )


def hourly_demand(energy: DataFrame) -> DataFrame:
    """Demand per utility, building and UTC hour."""
    return energy.groupBy("utility", "buildingname", utc_hour_start(F.col("readingtime")).alias("hour")).agg(F.sum("demand_kwh").alias("demand_kwh"))


def peak_demand(demand: DataFrame) -> DataFrame:
    """What each building drew in the hour of highest campus demand, per month and utility.

    If hours tie, the earliest counts. Shares are null when the campus drew
    nothing.
    """
    campus = demand.groupBy("utility", "hour").agg(F.sum("demand_kwh").alias("campus_kwh"))
    highest = F.max(F.struct("campus_kwh", (-F.unix_micros("hour")).alias("earliest"), "hour"))
    peaks = (
        campus.groupBy(utc_month_start(F.col("hour")).alias("month"), "utility")
        .agg(highest.alias("peak"))
        .select("month", "utility", F.col("peak.hour").alias("hour"), "peak.campus_kwh")
    )
    return demand.join(peaks, ["utility", "hour"]).select(
        "month",
        "utility",
        "buildingname",
        F.col("hour").alias("peak_hour"),
        "demand_kwh",
        "campus_kwh",
        F.when(F.col("campus_kwh") > 0, 100 * F.col("demand_kwh") / F.col("campus_kwh")).alias("share_pct"),
    )


def meter_health(settled: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Signs of a faulty meter: its longest silence, longest run of one value, and largest value over the median."""
    by_time = Window.partitionBy("meterid").orderBy("readingtime")
    placed = settled.select(
        "meterid",
        "readingtime",
        "readingvalue",
        F.row_number().over(by_time).alias("place"),
        _hours(F.lag("readingtime").over(by_time), F.col("readingtime")).alias("gap"),
        F.lag("readingvalue").over(by_time).alias("previous"),
    )
    opens = F.when(F.col("previous").isNull() | (F.col("previous") != F.col("readingvalue")), F.col("place"))
    runs = placed.withColumn("run", F.col("place") - F.max(opens).over(by_time) + 1)
    first, last = (F.lit(t).cast("timestamp") for t in (start, end))
    median = F.median("readingvalue")
    return runs.groupBy("meterid").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.greatest(F.max("gap"), _hours(first, F.min("readingtime")), _hours(F.max("readingtime"), last)).alias("longest_gap_hours"),
        F.max("run").cast("long").alias("longest_stuck_run"),
        F.when(median > 0, F.max("readingvalue") / median).alias("max_to_median"),
    )


def overnight_base_load(readings: DataFrame) -> DataFrame:
    """How far each site's use drops overnight, from its mean reading per UTC hour of day.

    Sites need readings in an overnight hour and in another one. Hours without
    readings are left out. The drop is null when the peak is zero or less.
    """
    hourly = readings.groupBy("sitename", "utility", utc_hour_of_day(F.col("readingtime")).alias("hour")).agg(F.avg("readingvalue").alias("mean"))
    overnight = F.col("hour").isin(*OVERNIGHT_HOURS)
    drop = F.when(F.col("peak_avg") > 0, 100 * (1 - F.col("overnight_avg") / F.col("peak_avg")))
    return (
        hourly.groupBy("sitename", "utility")
        .agg(
            F.avg(F.when(overnight, F.col("mean"))).alias("overnight_avg"),
            F.max(F.struct("mean", (-F.col("hour")).alias("earliest"))).alias("peak"),
            F.count_if(~overnight).alias("n_other"),
        )
        .where("overnight_avg is not null and n_other > 0")
        .select("sitename", "utility", "overnight_avg", F.col("peak.mean").alias("peak_avg"), (-F.col("peak.earliest")).alias("peak_hour"))
        .withColumn("drop_pct", drop)
        .withColumn("flat_load", F.col("drop_pct") < LEAST_DROP_PCT)
    )


def weather_adjusted_savings(daily: DataFrame, weather: DataFrame) -> DataFrame:
    """April's energy per building and utility against what its earlier use predicts for April's weather.

    A line through the days from January to March gives energy by heating
    degrees. Days without a temperature are left out. Buildings need an April
    day and two different degrees before it. The change is null when the
    expected energy is zero or less.
    """
    degrees = (
        weather.dropDuplicates(["date"])
        .groupBy(utc_day_start(F.col("date")).alias("day"))
        .agg(F.avg("temperature_2m").alias("temperature"))
        .where(F.col("temperature").isNotNull())
        .select("day", F.greatest(F.lit(0.0), HEATING_BELOW - F.col("temperature")).alias("degrees"))
    )
    april = F.month(utc_date(F.col("day"))) == 4
    x, y = F.when(~april, F.col("degrees")), F.when(~april, F.col("energy_kwh"))
    fits = daily.join(degrees, "day").groupBy("buildingname", "utility").agg(
        F.count(y).alias("n_fit_days"),
        F.regr_intercept(y, x).alias("base_kwh"),
        F.regr_slope(y, x).alias("kwh_per_degree"),
        F.count_if(april).alias("n_days"),
        F.sum(F.when(april, F.col("energy_kwh"))).alias("actual_kwh"),
        F.sum(F.when(april, F.col("degrees"))).alias("april_degrees"),
        (F.min(x) < F.max(x)).alias("varied"),
    )
    expected = F.col("n_days") * F.col("base_kwh") + F.col("kwh_per_degree") * F.col("april_degrees")
    return (
        fits.where("n_days > 0 and varied")
        .withColumn("expected_kwh", expected)
        .withColumn("change_pct", F.when(F.col("expected_kwh") > 0, 100 * (F.col("actual_kwh") - F.col("expected_kwh")) / F.col("expected_kwh")))
        .drop("april_degrees", "varied")
    )


def _register_meters(directory: DataFrame) -> DataFrame:
    return directory.where(F.col("readingkind") == "register").select("meterid")


def metered_usage(settled: DataFrame, directory: DataFrame) -> DataFrame:
    """Use per hour of every meter: readings as they are, registers by the change since their last reading."""
    registers = register_usage(settled, directory).where("usage_per_hour is not null")
    intervals = settled.join(_register_meters(directory), "meterid", "left_anti")
    return intervals.select("meterid", "readingtime", F.col("readingvalue").alias("usage")).union(
        registers.select("meterid", "readingtime", "usage_per_hour")
    )


def abnormal_usage(usage: DataFrame, times: float = 10.0) -> DataFrame:
    """Readings far above what the same meter normally shows at that hour.

    A meter's readings are compared within the same hour of day on the same
    kind of day, Monday to Friday or weekend. Normal is their median, and the
    spread is the median distance from it, so neither large meters nor a few
    spikes shift the bounds. ``n_meters`` tells single faulty meters from
    campus-wide events: how many meters are reported in the same hour.

    The windows hold one meter's readings at one hour of day, at most a few
    per day of the period.
    """
    same_hours = Window.partitionBy("meterid", utc_hour_of_day(F.col("readingtime")), F.weekday(utc_date(F.col("readingtime"))) >= 5)
    excess = F.col("usage") - F.col("median_usage")
    found = (
        usage.withColumn("median_usage", F.median("usage").over(same_hours))
        .withColumn("spread", F.median(F.abs(excess)).over(same_hours))
        .where(excess > times * F.col("spread"))
        .withColumns({"score": safe_div(excess, F.col("spread")), "hour": utc_hour_start(F.col("readingtime"))})
    )
    found = store_stage(found, "abnormal")
    return found.join(found.groupBy("hour").agg(F.countDistinct("meterid").alias("n_meters")), "hour").select(
        "meterid", "readingtime", "usage", "median_usage", "spread", "score", "n_meters"
    )


def fill_missing_hours(settled: DataFrame, directory: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Every hour of the period for every meter that reports hourly use, with missing hours estimated.

    ``basis`` tells where ``usage`` comes from: ``measured``, or the meter's
    median over measured hours of the same weekday and hour of day, of the same
    hour of day, or over all of them, the first that exists.

    Hourly use is shuffled by meter once, for all steps. A meter has at most one
    row per hour there, so no window grows with how often a meter reports.
    """
    intervals = settled.join(_register_meters(directory), "meterid", "left_anti")
    measured = store_stage(
        intervals.groupBy("meterid", utc_hour_start(F.col("readingtime")).alias("hour")).agg(F.sum("readingvalue").alias("measured")), "measured"
    )
    one_hour = F.expr("interval 1 hour")
    first, last = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp") - one_hour
    by_time = Window.partitionBy("meterid").orderBy("hour")
    # Each measured hour stands for itself and the missing ones up to the next;
    # a meter's first and last one also for those up to the ends of the period.
    since = F.when(F.lag("hour").over(by_time).isNull(), F.least(first, F.col("hour"))).otherwise(F.col("hour"))
    until = F.coalesce(F.lead("hour").over(by_time) - one_hour, F.greatest(last, F.col("hour")))
    hours = (
        measured.where("meterid is not null")
        .withColumns({"since": since, "until": until})
        .withColumn("each", F.explode(F.sequence("since", "until", one_hour)))
        .select("meterid", F.col("each").alias("hour"), F.when(F.col("hour") == F.col("each"), F.col("measured")).alias("measured"))
        .withColumns({"weekday": F.weekday(utc_date(F.col("hour"))), "hour_of_day": utc_hour_of_day(F.col("hour"))})
        # One order serves all windows below.
        .sortWithinPartitions("meterid", "hour_of_day", "weekday")
    )

    def typical(*by: str) -> Column:
        return F.median("measured").over(Window.partitionBy("meterid", *by))

    filled = hours.withColumns(
        {"by_weekday": typical("hour_of_day", "weekday"), "by_hour": typical("hour_of_day"), "by_meter": typical()}
    ).where(F.col("hour").between(first, last))
    sources = {"measured": "measured", "weekday": "by_weekday", "hour": "by_hour", "meter": "by_meter"}
    basis = F.coalesce(*(F.when(F.col(column).isNotNull(), F.lit(name)) for name, column in sources.items()))
    return filled.select("meterid", "hour", F.coalesce(*sources.values()).alias("usage"), basis.alias("basis"))
