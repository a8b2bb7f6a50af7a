"""Forecasts and daily courses, on series made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from wattline.operators import habits

DAY = dt.timedelta(days=1)


def _days(first, n):
    start = dt.datetime.fromisoformat(first).replace(tzinfo=dt.timezone.utc)
    return [start + i * DAY for i in range(n)]


def test_forecast_takes_the_usual_day_of_its_kind_and_no_later_energy(spark):
    rows = [("Hall", "GAS", d, 10.0 if d.weekday() < 5 else 4.0) for d in _days("2025-02-01", 82)]
    rows[-1] = (*rows[-1][:3], 1e9)
    rows += [("New", "GAS", _days("2025-04-23", 1)[0], 7.0), ("Old", "GAS", _days("2025-01-05", 1)[0], 3.0)]
    for later in (1.0, 1000.0):
        known = rows + [(name, "GAS", d, later) for name in ("Hall", "Unseen") for d in _days("2025-04-24", 7)]
        daily = spark.createDataFrame(known, "buildingname string, utility string, day timestamp, energy_kwh double")
        got = {(r.buildingname, r.day.isoformat()[:10]): r for r in habits.forecast_energy(daily, "2025-04-24").collect()}
        assert {k[0] for k in got} == {"Hall", "New", "Old"} and len(got) == 21
        assert got["Hall", "2025-04-24"].forecast_kwh == 10.0 and got["Hall", "2025-04-26"].forecast_kwh == 4.0
        assert got["Hall", "2025-04-24"].actual_kwh == later
        assert (got["Hall", "2025-04-26"].last_week_kwh, got["New", "2025-04-30"].last_week_kwh) == (4.0, 7.0)
        assert got["New", "2025-04-26"].forecast_kwh == 7.0 and got["Old", "2025-04-24"].forecast_kwh == 3.0


def test_forecast_beats_repeating_last_week(spark, data_root):
    from wattline.plans import metering

    rows = metering.forecast_building_energy(spark, f"{data_root}/sf0.01").where("actual_kwh > 0 AND last_week_kwh IS NOT NULL").collect()

    def error(guess):
        return np.median([abs(r[guess] - r.actual_kwh) / r.actual_kwh for r in rows])

    assert len(rows) > 300 and error("forecast_kwh") < error("last_week_kwh")


def _demand(spark, courses, days=3):
    rows = [
        (name, "GAS", d + dt.timedelta(hours=h), level)
        for name, course in courses.items()
        for d in _days("2025-01-06", days)
        for h, level in enumerate(course)
    ]
    return spark.createDataFrame(rows, "buildingname string, utility string, hour timestamp, demand_kwh double")


def test_groups_follow_the_course_of_the_day_not_the_size(spark):
    rng = random.Random(1)
    kinds = [[1 + 0.9 * math.sin(2 * math.pi * (h + 5 * k) / 24) for h in range(24)] for k in range(4)] + [[1.0] * 24]
    courses = {f"{k}-{i}": [10**i * v * rng.uniform(0.98, 1.02) for v in kind] for k, kind in enumerate(kinds) for i in range(4)}
    courses |= {"idle": [0.0] * 24, "half": [1.0] * 12}
    got = {r.buildingname: r for r in habits.load_shape_groups(_demand(spark, courses)).collect()}
    assert set(got) == set(courses) - {"idle", "half"}
    groups = {k: {got[f"{k}-{i}"].group_id for i in range(4)} for k in range(5)}
    assert all(len(ids) == 1 for ids in groups.values()) and set.union(*groups.values()) == {1, 2, 3, 4, 5}
    for k in range(5):
        members = np.array([got[f"{k}-{i}"].shape for i in range(4)])
        assert members.mean(axis=1) == pytest.approx(1.0)
        distances = np.linalg.norm(members - members.mean(axis=0), axis=1)
        assert distances == pytest.approx([got[f"{k}-{i}"].distance for i in range(4)])


@pytest.mark.parametrize("courses, groups", [({}, set()), ({"a": [1.0] * 24, "b": [5.0] * 24}, {1}), ({"a": [1.0] * 24, "b": [1.0] * 23 + [2.0]}, {1, 2})])
def test_fewer_shapes_give_fewer_groups(spark, courses, groups):
    assert {r.group_id for r in habits.load_shape_groups(_demand(spark, courses)).collect()} == groups
