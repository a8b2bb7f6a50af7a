"""Refitting from stored sums equals fitting all earlier rows at once."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattline.operators import regression
from wattline.plans import refit
from wattline.plans.analysis import EnergyAnalysis
from wattline.sources.tables import TableStore


def _truncated(spark, folder, scratch, end):
    """The analysis over readings taken before ``end`` only."""
    for name in ("building_metadata", "weather_hourly"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{scratch}/{end}/{name}.parquet")
    readings = spark.read.parquet(f"{folder}/meter_readings.parquet")
    readings.where(F.col("readingtime") < F.lit(f"{end}T00:00:00Z").cast("timestamp")).write.parquet(f"{scratch}/{end}/meter_readings.parquet")
    return EnergyAnalysis.from_folder(spark, f"{scratch}/{end}")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_refit_equals_a_fit_over_the_readings_known_by_then(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    rows = {str(r.month)[:10]: r for r in refit.monthly_model_refit(spark, folder, f"{scratch}/sums").collect()}
    assert sorted(rows) == ["2025-02-01", "2025-03-01", "2025-04-01"]
    month = "2025-03-01"
    then = _truncated(spark, folder, scratch, month)
    want, got = regression.fit_linear_model(then.features), rows[month]
    assert got.n_train == then.features.count() == want.n_train
    assert got.intercept == pytest.approx(want.intercept, rel=1e-6)
    assert [got[f"coef_{f}"] for f in regression.FEATURES] == pytest.approx(list(want.coefficients), rel=1e-6, abs=1e-9)

    days = EnergyAnalysis.from_folder(spark, folder).daily_eff.where("day >= '2025-03-01' AND day < '2025-04-01'")
    priority = {r.sitename for r in then.priority.collect()}
    label, guess = [], []
    for r in days.selectExpr("*", "weekday(day) AS day_of_week").collect():
        values = (r.square_meters, r.n_readings, r.day_of_week, r.sitename in priority)
        label.append(r.energy_per_sqm)
        guess.append(want.intercept + sum(c * v for c, v in zip(want.coefficients, values)))
    label, mean = np.array(label), np.mean([r[0] for r in then.features.select(regression.LABEL).collect()])
    assert got.n_test == len(label)
    assert got.rmse == pytest.approx(np.sqrt(np.mean((label - guess) ** 2)), rel=1e-6)
    assert got.baseline_rmse == pytest.approx(np.sqrt(np.mean((label - mean) ** 2)), rel=1e-9)


def test_stored_months_are_not_summed_again_unless_changed(spark, scratch):
    def features(usage):
        rows = [("Hall", f"2025-0{m}-0{d}", usage * d, 10.0 * d, float(d), float(d % 7), 0.0) for m in (1, 2) for d in range(1, 6)]
        names = "sitename string, day string, energy_per_sqm double, square_meters double, n_readings double, day_of_week double, is_priority double"
        return spark.createDataFrame(rows, names).withColumn("day", F.col("day").cast("timestamp"))

    def labels(changed=()):
        with TableStore(spark, scratch) as store:
            sums = refit.update_sums(store, features(usage), changed)
            return {r.period: r["one_x_energy_per_sqm"] for r in sums.collect()}

    usage = 1.0
    assert labels() == {"2025-01-01": 15.0, "2025-02-01": 15.0}
    usage = 2.0
    assert labels() == {"2025-01-01": 15.0, "2025-02-01": 15.0}
    assert labels(["2025-02-01"]) == {"2025-01-01": 15.0, "2025-02-01": 30.0}


def test_no_rows_give_no_fit(spark):
    empty = spark.createDataFrame([], "sitename string, square_meters double, n_readings double, day_of_week double, energy_per_sqm double")
    fit, mean = regression.fit_from_sums(regression.product_sums(empty, ["sitename"]), spark.createDataFrame([], "sitename string"))
    assert fit.n_train == 0 and np.isnan(fit.intercept) and np.isnan(mean)
