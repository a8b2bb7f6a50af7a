"""Misspelt names, last observed weather and abnormal usage, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from wattline import schemas
from wattline.operators import metering, names, observed_weather, trends

UTC = dt.timezone.utc


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def _misspell(rng, name, times):
    for _ in range(times):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "x", "aa"]) + name[at + rng.randint(0, 1) :]
    return name


def test_no_close_pair_of_names_is_missed(spark):
    rng = random.Random(2)
    words = ["hall", "annex", "center", "north", "science", "aaaa", "library", "b"]
    right = {" ".join(rng.choice(words) for _ in range(rng.randint(1, 6))) for _ in range(120)} | {"", "a", "ab"}
    left = {_misspell(rng, name, rng.randint(0, 4)) for name in sorted(right) for _ in range(2)} | {"", "ab", "b"}
    want = {(a, b) for a in left for b in right if 7 * _edits(a, b) <= max(len(a), len(b))}
    got = names.close_keys(*(spark.createDataFrame([(k,) for k in sorted(keys)], "key string") for keys in (left, right))).collect()
    assert {(r.left_key, r.right_key) for r in got} == want and len(want) > 100
    for r in got:
        assert r.similarity == pytest.approx(1 - _edits(r.left_key, r.right_key) / max(len(r.left_key), len(r.right_key), 1))


def test_misspelt_names_find_their_building_and_doubtful_ones_stay_open(spark):
    buildings = [("Old Library", None, "OL", "1", "C", 0.0, 0.0), ("Marsh Hall A", None, None, "1", "C", 0.0, 0.0), ("Marsh Hall B", None, None, "1", "C", 0.0, 0.0)]
    sites = ["Old Libary", "OLD  LIBRARY", "Marsh Hall", "Marsh Hall A", "Gymnasium", None, "ol"]
    readings = spark.createDataFrame([(s,) for s in sites], "sitename string")
    got = {r.site_name_key: (r.n_buildings, r.buildingname) for r in names.match_site_names(readings, spark.createDataFrame(buildings, schemas.BUILDING_METADATA)).collect()}
    assert got == {
        "old libary": (1, "Old Library"), "old library": (1, "Old Library"), "ol": (1, "Old Library"),
        "marsh hall": (0, None), "marsh hall a": (1, "Marsh Hall A"), "gymnasium": (0, None),
    }


def _weather(spark, rows):
    """Observations from (time, temperature, cloud cover)."""
    full = [(t, temperature, None, None, None, None, cloud, 0.0, 0.0, "p") for t, temperature, cloud in rows]
    return spark.createDataFrame(full, schemas.WEATHER_HOURLY)


def test_weather_is_the_last_observed_and_at_most_three_hours_old(spark):
    def at(hour, minute=0, micro=0):
        return dt.datetime(2025, 1, 2, hour, minute, 0, micro, tzinfo=UTC)

    weather = _weather(spark, [(at(5), 1.0, 50.0), (at(6, 10), None, 60.0), (at(6, 10), None, 60.0), (at(7), float("nan"), None), (at(20), 9.0, None)])
    expected = {
        at(4, 59): (None, None, None), at(5): (at(5), 1.0, 50.0), at(6, 9): (at(5), 1.0, 50.0), at(6, 10): (at(6, 10), 1.0, 60.0),
        at(8): (at(7), 1.0, 60.0), at(8, 0, 1): (at(7), None, 60.0), at(9, 11): (at(7), None, None), at(10): (at(7), None, None), at(10, 0, 1): (None, None, None),
    }
    readings = spark.createDataFrame([(t,) for t in [*expected, at(5)]] + [(None,)], "readingtime timestamp")
    got = observed_weather.attach_latest_weather(readings, weather).collect()
    assert len(got) == len(expected) + 2
    for r in got:
        found = tuple(t.astimezone(UTC) if isinstance(t, dt.datetime) else t for t in (r.observed_at, r.temperature_2m, r.cloud_cover))
        assert found == (expected[r.readingtime.astimezone(UTC)] if r.readingtime else (None, None, None))


def test_planted_faults_are_found_and_large_meters_are_not(spark):
    rng = random.Random(3)
    monday = dt.datetime(2025, 1, 6, 9, tzinfo=UTC)
    rows = []
    for meter, size in ((1, 1.0), (2, 1e6), (3, 50.0)):
        rows += [(meter, monday + dt.timedelta(weeks=w, days=d), size * rng.uniform(0.9, 1.1)) for w in range(8) for d in range(5)]
    rows[3], rows[43] = (*rows[3][:2], 500.0), (*rows[43][:2], 9e9)
    rows.append((4, monday, 5.0))
    got = metering.abnormal_usage(spark.createDataFrame(rows, "meterid long, readingtime timestamp, usage double")).collect()
    assert {(r.meterid, r.usage, r.n_meters) for r in got} == {(1, 500.0, 2), (2, 9e9, 2)}


def test_start_of_a_trend_and_calendar_fields(spark):
    day = dt.datetime(2025, 3, 31, 23, 15, tzinfo=UTC)
    trend = spark.createDataFrame([(2, "GAS", "B"), (1, "STEAM", "A"), (1, "GAS", "C"), (1, "GAS", "B")], "day int, utility string, sitename string")
    assert [tuple(r) for r in trends.first_rows(trend, n=3).collect()] == [(1, "GAS", "B"), (1, "GAS", "C"), (1, "STEAM", "A")]
    row = trends.add_calendar_fields(spark.createDataFrame([(day, 2)], "readingtime timestamp, readingvalue int")).first()
    assert (row.usage, row.month, row.day, row.hour) == (2.0, 3, 31, 23) and row.ts == row.readingtime
