"""Hand-worked cases of settling readings and turning registers into energy."""

from __future__ import annotations

import datetime as dt

import pytest

from wattline import schemas
from wattline.operators import metering


def at(day: int, hour: int = 0, month: int = 1) -> dt.datetime:
    return dt.datetime(2025, month, day, hour, tzinfo=dt.timezone.utc)


def deliveries(spark, rows):
    """Readings from (meterid, time, value, file)."""
    full = [(m, 1, "Hall", "GAS", t, v, "therms", 2025, 1, f, None) for m, t, v, f in rows]
    return spark.createDataFrame(full, schemas.METER_READINGS)


def directory(spark, *rows):
    return spark.createDataFrame(rows, schemas.METER_DIRECTORY)


def test_last_file_wins_and_unusable_rows_are_set_aside(spark):
    rows = deliveries(
        spark,
        [
            (1, at(1), 5.0, "a.csv"),
            (1, at(1), 5.0, "a.csv"),
            (1, at(1), 4.0, "b.csv"),
            (1, at(1), 3.0, "b.csv"),
            (1, at(2), float("nan"), "a.csv"),
            (1, None, None, "a.csv"),
            (1, at(1, month=5), 1.0, "b.csv"),
        ],
    )
    (row,) = metering.settle_readings(rows).collect()
    assert (row.readingvalue, row.source_file, row.n_rows, row.corrected) == (4.0, "b.csv", 4, True)
    assert sorted(r.reason for r in metering.rejected_readings(rows).collect()) == ["period", "time", "value"]


def test_register_use_skips_faults_and_nulls_exchanged_meters(spark):
    rows = deliveries(spark, [(1, at(1, h), v, "a.csv") for h, v in [(0, 100.0), (1, 0.0), (2, 130.0), (3, 130.0), (4, 7.0)]])
    meters = directory(spark, (1, "Hall", "GAS", "register", "therms", 29.3))
    got = metering.register_usage(metering.settle_readings(rows), meters).orderBy("readingtime").collect()
    assert [(r.usage, r.hours, r.usage_per_hour) for r in got] == [(30.0, 2.0, 15.0), (0.0, 1.0, 0.0), (None, 1.0, None)]


def test_energy_adds_both_kinds_of_meters_in_kwh(spark):
    rows = deliveries(spark, [(1, at(1, 1), 10.0, "a"), (2, at(1, 0), 50.0, "a"), (2, at(1, 2), 54.0, "a"), (3, at(1), 9.0, "a"), (4, at(1), 9.0, "a")])
    meters = directory(
        spark,
        (1, "Hall", "GAS", "interval", "therms", 2.0),
        (2, "Hall", "GAS", "register", "therms", 3.0),
        (3, None, "GAS", "interval", "therms", 2.0),
    )
    settled = metering.settle_readings(rows)
    buildings = spark.createDataFrame([("Hall", None, None, "16", None, None, None)] * 2, schemas.BUILDING_METADATA)
    (row,) = metering.building_energy(metering.metered_energy(settled, meters), buildings).collect()
    assert (row.energy_kwh, row.n_meters, row.kwh_per_sqm) == (32.0, 2, 2.0)
    assert sorted(r.meterid for r in metering.unassigned_meters(settled, meters).collect()) == [3, 4]


def test_meter_health_counts_silence_and_stuck_values(spark):
    values = [(1, 2.0), (2, 2.0), (3, 2.0), (5, 8.0), (6, 2.0)]
    rows = deliveries(spark, [(1, at(1, h), v, "a") for h, v in values])
    (row,) = metering.meter_health(metering.settle_readings(rows), end="2025-01-01T08:30:00Z").collect()
    assert (row.n_readings, row.longest_gap_hours, row.longest_stuck_run, row.max_to_median) == (5, 2.5, 3, 4.0)


def test_savings_compare_april_with_the_line_through_earlier_days(spark):
    daily = spark.createDataFrame(
        [(at(1), "Hall", "GAS", 20.0), (at(2), "Hall", "GAS", 30.0), (at(1, month=4), "Hall", "GAS", 20.0)],
        "day timestamp, buildingname string, utility string, energy_kwh double",
    )
    weather = spark.createDataFrame([(at(1), 13.0), (at(2), 8.0), (at(2), 8.0), (at(1, month=4), 3.0)], "date timestamp, temperature_2m double")
    (row,) = metering.weather_adjusted_savings(daily, weather).collect()
    assert (row.n_fit_days, row.n_days) == (2, 1)
    assert [row.base_kwh, row.kwh_per_degree, row.expected_kwh, row.change_pct] == pytest.approx([10.0, 2.0, 40.0, -50.0])


def test_missing_hours_come_from_the_same_meter(spark):
    rows = deliveries(
        spark,
        [
            (1, dt.datetime(2024, 12, 30, 5, tzinfo=dt.timezone.utc), 4.0, "a"),  # a Monday before the period
            (1, at(6, 5), 7.0, "a"),
            (1, at(6, 5) + dt.timedelta(minutes=30), 3.0, "a"),
            (1, at(7, 9), -1.0, "a"),
            (2, at(1), 9.0, "a"),
            (None, at(1), 5.0, "a"),
        ],
    )
    settled = metering.settle_readings(rows, start="2024-12-01T00:00:00Z")
    filled = metering.fill_missing_hours(settled, directory(spark, (2, "Hall", "GAS", "register", "therms", 1.0)))
    plan = filled._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    got = {(r.meterid, r.hour): (r.usage, r.basis) for r in filled.selectExpr("meterid", "unix_seconds(hour) AS hour", "usage", "basis").collect()}
    assert filled.count() == len(got) == 2880 and {meter for meter, _ in got} == {1}
    # Hours before the period give no rows, but count as habits of the meter.
    expected = {
        at(6, 5): (10.0, "measured"),
        at(13, 5): (7.0, "weekday"),
        at(14, 5): (7.0, "hour"),
        at(7, 9): (-1.0, "measured"),
        at(14, 9): (-1.0, "weekday"),
        at(1): (4.0, "meter"),
        at(30, 23, month=4): (4.0, "meter"),
    }
    assert {time: got[1, int(time.timestamp())] for time in expected} == expected


def test_no_readings_give_no_hours(spark):
    assert metering.fill_missing_hours(metering.settle_readings(deliveries(spark, [])), directory(spark)).count() == 0
