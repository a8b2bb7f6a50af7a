"""Stored-table jobs, exports, the model and the streaming jobs on the test tables."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, duckdb_result, spark_result
from wattline.functions.stages import store_stage
from wattline.operators import cleaning, insights, regression
from wattline.plans import jobs, refresh
from wattline.plans.analysis import EnergyAnalysis
from wattline.plans.sql import reference_sql
from wattline.sources.readers import InputPaths, read_meter_readings
from wattline.sources.tables import TableStore
from wattline.streaming import alerts, ingest, merge, trend


def land_files(spark, folder: str, landing: str) -> list[str]:
    """Split the readings table into one Parquet file per delivered file, in order."""
    readings = spark.read.parquet(InputPaths.in_folder(folder).readings)
    names = [r[0] for r in readings.select("source_file").distinct().orderBy("source_file").collect()]
    os.makedirs(landing, exist_ok=True)
    for i, name in enumerate(names):
        staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        readings.filter(F.col("source_file") == name).coalesce(1).write.mode("overwrite").parquet(staging)
        part = next(f for f in os.listdir(staging) if f.startswith("part-") and f.endswith(".parquet"))
        path = os.path.join(landing, f"{i:02d}-{os.path.splitext(name)[0]}.parquet")
        shutil.move(os.path.join(staging, part), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return names


# --- model ------------------------------------------------------------------


def test_predictions_reproduce_a_refit_on_the_training_rows(spark, sf001):
    a = EnergyAnalysis.from_folder(spark, sf001)
    train, test = a.split
    features = a.features
    n_all, n_train, n_test = features.count(), train.count(), test.count()
    assert n_train + n_test == n_all
    assert 0.15 < n_test / n_all < 0.25

    x = np.array(train.select(*regression.FEATURES).collect(), dtype=float)
    y = np.array([r[0] for r in train.select(regression.LABEL).collect()], dtype=float)
    varying = [j for j in range(x.shape[1]) if x[:, j].min() != x[:, j].max()]
    design = np.column_stack([np.ones(len(x)), x[:, varying]])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    coefs = np.zeros(x.shape[1])
    coefs[varying] = beta[1:]
    assert a.fit.intercept == pytest.approx(beta[0], rel=1e-6, abs=1e-9)
    assert np.allclose(a.fit.coefficients, coefs, rtol=1e-6, atol=1e-9)

    pred = a.predictions.collect()
    assert len(pred) == n_test
    for row in pred[:50]:
        want = beta[0] + sum(coefs[j] * row[f] for j, f in enumerate(regression.FEATURES))
        assert row["prediction"] == pytest.approx(want, rel=1e-6, abs=1e-9)
        assert row["abs_error"] == pytest.approx(abs(row["energy_per_sqm"] - row["prediction"]))


def test_model_laws(spark, sf001):
    a = EnergyAnalysis.from_folder(spark, sf001)
    ev = a.evaluation().first()
    assert ev["n_train"] + ev["n_test"] == a.features.count()
    by_site = a.building_errors.collect()
    assert sum(r["n_rows"] for r in by_site) == ev["n_test"]
    assert all(0 <= r["mae"] <= r["rmse"] + 1e-12 for r in by_site)
    hist = a.error_distribution.collect()
    assert sum(r["count"] for r in hist) == ev["n_test"]
    for r in a.daily_errors.collect():
        assert r["avg_abs_error"] + 1e-9 >= abs(r["avg_actual"] - r["avg_predicted"])
    coef = {r["feature"]: r for r in a.coefficients().collect()}
    assert set(coef) == {*regression.FEATURES, "intercept"}


# --- stored tables and exports ----------------------------------------------


def test_full_refresh_twice_gives_the_same_tables(spark, sf001, scratch):
    first = {r["table_name"]: r["n_rows"] for r in refresh.full_refresh(spark, sf001, scratch).collect()}
    second = {r["table_name"]: r["n_rows"] for r in refresh.full_refresh(spark, sf001, scratch).collect()}
    assert first == second and len(first) == 16
    assert first["daily_trend"] == jobs.daily_trend(spark, sf001).count()
    assert first["dashboard_daily_kpis"] == jobs.energy_dashboard_tables(spark, sf001, scratch).count()


def test_exports_round_trip(spark, sf001, scratch):
    counts = refresh.export_dashboard_tables(spark, sf001, scratch).collect()
    assert len(counts) == 14
    kpis = TableStore(spark, scratch).read("dashboard_daily_kpis")
    for fmt in ("csv", "json"):
        back = spark.read.schema(kpis.schema).option("header", "true").format(fmt).load(f"{scratch}/exports/dashboard_daily_kpis/{fmt}")
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, kpis.collect()))
    assert all(r["n_rows"] > 0 for r in counts)


def test_clean_job_fails_naming_missing_columns(spark, scratch):
    # made-up file for the test: readings without a utility column
    df = spark.createDataFrame([(1, "A", 1.0)], "meterid long, sitename string, readingvalue double")
    df.write.parquet(os.path.join(scratch, "meter_readings.parquet"))
    with pytest.raises(ValueError, match="readingtime, utility"):
        cleaning.clean_readings(spark.read.parquet(os.path.join(scratch, "meter_readings.parquet")))


# --- streaming and merges -----------------------------------------------------


def test_stream_ingest_restarts_without_loss_or_doubling(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    names = land_files(spark, odd, landing)
    table, ckpt = os.path.join(scratch, "clean"), os.path.join(scratch, "ckpt")
    q = ingest.start_clean_ingest(spark, landing, table, ckpt)
    q.awaitTermination()
    q = ingest.start_clean_ingest(spark, landing, table, ckpt)
    q.awaitTermination()
    got = spark_result(spark.read.parquet(table))
    want = duckdb_result(reference_sql("clean_meter_readings"), odd)
    assert_same_rows(got, want)
    assert len(names) == 4


def test_stream_ingest_stopped_mid_stream_resumes_exactly_once(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    land_files(spark, odd, landing)
    table, ckpt = os.path.join(scratch, "clean"), os.path.join(scratch, "ckpt")
    q = ingest.start_clean_ingest(spark, landing, table, ckpt, once=False, interval="0 seconds")
    deadline = time.time() + 120
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in q.recentProgress):
        time.sleep(0.2)
    q.stop()
    partial = spark.read.parquet(table).count()
    ingest.start_clean_ingest(spark, landing, table, ckpt).awaitTermination()
    got = spark_result(spark.read.parquet(table))
    want = duckdb_result(reference_sql("clean_meter_readings"), odd)
    assert 0 < partial <= len(want[1])
    assert_same_rows(got, want)


def test_stream_daily_trend_counts_late_rows(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    land_files(spark, odd, landing)
    got = trend.stream_daily_trend(spark, landing, os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt"))
    assert_same_rows(spark_result(got), duckdb_result(reference_sql("energy_trends"), odd))


def test_stream_daily_trend_stopped_mid_stream_resumes(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    land_files(spark, odd, landing)
    table, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    q = trend.start_daily_trend(spark, landing, table, ckpt, once=False, interval="0 seconds")
    deadline = time.time() + 120
    while time.time() < deadline and not any(p["numInputRows"] > 0 for p in q.recentProgress):
        time.sleep(0.2)
    q.stop()
    trend.start_daily_trend(spark, landing, table, ckpt).awaitTermination()
    assert_same_rows(spark_result(merge.read_daily_trend(spark, table)), duckdb_result(reference_sql("energy_trends"), odd))


def test_stream_alerts_equal_batch_alerts(spark, odd, scratch):
    landing = os.path.join(scratch, "landing")
    land_files(spark, odd, landing)
    history = read_meter_readings(spark, InputPaths.in_folder(odd).readings)
    got = alerts.stream_usage_alerts(spark, landing, history, os.path.join(scratch, "alerts"), os.path.join(scratch, "ckpt"))
    assert_same_rows(spark_result(got), duckdb_result(reference_sql("baseline_alerts"), odd))


def _batches_of_parts(spark, odd, scratch, start):
    """Micro-batches with rows that a stream needs for a delivery of six parts."""
    landing = os.path.join(scratch, "landing")
    read_meter_readings(spark, InputPaths.in_folder(odd).readings).repartition(6).write.parquet(f"{landing}/delivery")
    query = start(landing, os.path.join(scratch, "table"), os.path.join(scratch, "ckpt"))
    query.awaitTermination()
    return sum(p["numInputRows"] > 0 for p in query.recentProgress)


def test_daily_trend_merges_a_delivery_of_many_parts_at_once(spark, odd, scratch):
    assert _batches_of_parts(spark, odd, scratch, lambda *folders: trend.start_daily_trend(spark, *folders)) == 1
    got = merge.read_daily_trend(spark, os.path.join(scratch, "table"))
    assert_same_rows(spark_result(got), duckdb_result(reference_sql("energy_trends"), odd))


def test_alerts_read_the_baselines_once_for_a_delivery_of_many_parts(spark, odd, scratch):
    history = read_meter_readings(spark, InputPaths.in_folder(odd).readings)
    baselines = store_stage(insights.site_utility_baselines(cleaning.trend_readings(history)))
    assert _batches_of_parts(spark, odd, scratch, lambda landing, *folders: alerts.start_usage_alerts(spark, landing, baselines, *folders)) == 1


def test_clean_ingest_appends_a_delivery_of_many_parts_at_once(spark, odd, scratch):
    assert _batches_of_parts(spark, odd, scratch, lambda *folders: ingest.start_clean_ingest(spark, *folders)) == 1


def _deliveries(spark, folder):
    readings = read_meter_readings(spark, InputPaths.in_folder(folder).readings)
    names = sorted(r[0] for r in readings.select("source_file").distinct().collect())
    return {name: readings.filter(F.col("source_file") == name) for name in names}, readings


def test_merging_a_file_twice_changes_nothing(spark, odd, scratch):
    files, _ = _deliveries(spark, odd)
    for name in reversed(files):
        assert merge.merge_delivery(spark, files[name], name, scratch)
    name = next(iter(files))
    assert not merge.merge_delivery(spark, files[name], name, scratch)
    assert_same_rows(spark_result(merge.read_daily_trend(spark, scratch)), duckdb_result(reference_sql("energy_trends"), odd))


def test_merge_redone_after_a_stop_before_it_was_published(spark, odd, scratch, monkeypatch):
    files, readings = _deliveries(spark, odd)
    first, second, *_ = files
    merge.merge_delivery(spark, files[first], first, scratch)
    before = sorted(map(str, merge.read_daily_trend(spark, scratch).collect()))

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(TableStore, "publish", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            merge.merge_delivery(spark, files[second], second, scratch)
    assert sorted(map(str, merge.read_daily_trend(spark, scratch).collect())) == before
    got = merge.upsert_daily_trend(spark, readings, scratch)
    assert_same_rows(spark_result(got), duckdb_result(reference_sql("energy_trends"), odd))


def test_deliveries_keep_three_trends_and_report_restated_months(spark, odd, scratch):
    _, readings = _deliveries(spark, odd)
    changes = merge.refresh_after_delivery(spark, readings, scratch)
    store = TableStore(spark, scratch)
    a = EnergyAnalysis.from_folder(spark, odd)
    for name, want in (("monthly_trend", a.monthly), ("hourly_trend", a.hourly)):
        assert_same_rows(spark_result(store.read(name).drop(merge.PART)), spark_result(want))
    last = {}
    for row in sorted(changes.collect(), key=lambda r: r.source_file):
        key = (row.month, row.sitename, row.utility)
        assert (row.usage_before, row.readings_before) == last.get(key, (None, 0))
        assert row.restated == (key in last)
        last[key] = (row.usage_after, row.readings_after)
    assert {k: v[1] for k, v in last.items()} == {(r.month, r.sitename, r.utility): r.n_readings for r in a.monthly.collect()}


def test_later_batches_read_and_keep_no_more_than_early_ones(spark, scratch):
    rows = [(f"2025-01-0{d} 05:00:00", 1.0, "Hall", "GAS") for d in (1, 2)]
    batch = spark.createDataFrame(rows, "t string, readingvalue double, sitename string, utility string").selectExpr(
        "timestamp(t) AS readingtime", "readingvalue", "sitename", "utility"
    )
    files = []
    for i in range(8):
        assert merge.merge_batch(spark, batch, i, scratch)
        files.append(len(glob.glob(f"{scratch}/daily_trend/**/part-*", recursive=True)))
    assert not merge.merge_batch(spark, batch, 7, scratch)
    assert files[2:] == [files[2]] * 6
    assert [(r.total_usage, r.n_readings) for r in merge.read_daily_trend(spark, scratch).collect()] == [(8.0, 8)] * 2


def test_model_reports_equal_a_recomputation_from_the_predictions(spark, sf001):
    from wattline.operators import insights, reports

    a = EnergyAnalysis.from_folder(spark, sf001)
    pred = a.predictions.toPandas()
    by_site = pred.groupby("sitename").agg(
        n_rows=("prediction", "size"),
        avg_actual=("energy_per_sqm", "mean"),
        avg_predicted=("prediction", "mean"),
        mae=("abs_error", "mean"),
        mse=("squared_error", "mean"),
    )
    got = {r["sitename"]: r for r in a.building_errors.collect()}
    assert set(got) == set(by_site.index)
    for site, want in by_site.iterrows():
        row = got[site]
        assert row["n_rows"] == want["n_rows"]
        assert row["mae"] == pytest.approx(want["mae"], rel=1e-9, abs=1e-12)
        assert row["rmse"] == pytest.approx(np.sqrt(want["mse"]), rel=1e-9, abs=1e-12)

    by_day = pred.groupby("day")["abs_error"].mean()
    days = {r["day"]: r["avg_abs_error"] for r in a.daily_errors.collect()}
    assert len(days) == len(by_day)
    assert sorted(days.values()) == pytest.approx(sorted(by_day.values), rel=1e-9)

    for width, frame in ((10, a.error_distribution), (2, regression.error_histogram(a.predictions, 2, "error_bucket"))):
        want = (np.floor(pred["abs_error"] / width) * width).astype("int64").value_counts().sort_index()
        got_hist = [tuple(r) for r in frame.collect()]
        assert got_hist == list(zip(want.index.tolist(), want.values.tolist()))

    accuracy = {r["sitename"]: r["accuracy_pct"] for r in reports.model_accuracy(a.building_errors, 1000).collect()}
    for site, want in by_site.iterrows():
        if want["avg_actual"] != 0:
            assert accuracy[site] == pytest.approx(round(100 * (1 - want["mae"] / want["avg_actual"]), 1), abs=0.051)

    under = {r["sitename"] for r in insights.underpredicted_sites(a.building_errors).collect()}
    assert under == set(by_site.index[by_site["avg_actual"] > 1.5 * by_site["avg_predicted"]])


def test_evaluation_and_charts_equal_a_recomputation(spark, sf001):
    from wattline.operators import insights, reports

    a = EnergyAnalysis.from_folder(spark, sf001)
    pred = a.predictions.toPandas()
    actual, guess = pred["energy_per_sqm"], pred["prediction"]
    naive = a.daily_eff.toPandas()["energy_per_sqm"].mean()
    ev = a.evaluation().first()
    for rmse, r2, error in ((ev["rmse"], ev["r2"], actual - guess), (ev["baseline_rmse"], ev["baseline_r2"], actual - naive)):
        assert rmse == pytest.approx(np.sqrt((error**2).mean()), rel=1e-9)
        assert r2 == pytest.approx(1 - (error**2).sum() / ((actual - actual.mean()) ** 2).sum(), rel=1e-6, abs=1e-9)

    pairs = {(r["actual"], r["predicted"]) for r in reports.actual_vs_predicted(a.predictions).collect()}
    assert 0 < len(pairs) <= 100 and pairs <= set(zip(actual, guess))

    by_day = pred.groupby("day")[["energy_per_sqm", "prediction"]].mean().sort_index().head(30)
    series = reports.prediction_timeseries(a.predictions).toPandas()
    assert len(series) == 30 and series["day"].is_monotonic_increasing
    assert np.allclose(series[["actual", "predicted"]], by_day)

    errors = {r["sitename"]: r["mae"] for r in a.building_errors.collect()}
    sizes = insights.size_vs_efficiency(a.building_summary, a.building_errors).collect()
    summary = {r["sitename"]: r for r in a.building_summary.collect()}
    assert len(sizes) == len(summary)
    for row in sizes:
        assert row["mae"] == errors.get(row["sitename"])
        assert row["avg_square_meters"] == summary[row["sitename"]]["avg_square_meters"]


def test_trend_grains_have_equal_totals(spark, odd):
    a = EnergyAnalysis.from_folder(spark, odd)
    daily = a.daily.agg(F.sum("total_usage"), F.sum("n_readings")).first()
    monthly = a.monthly.agg(F.sum("total_usage"), F.sum("n_readings")).first()
    hourly = a.hourly.agg(F.sum("total_energy")).first()
    assert daily[1] == monthly[1]
    assert daily[0] == pytest.approx(monthly[0], rel=1e-12)
    assert daily[0] == pytest.approx(hourly[0], rel=1e-12)


@pytest.mark.parametrize("name", ["pareto_cumulative", "rank_tiers", "building_summary", "intensity_spread"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(spark_result(getattr(jobs, name)(spark, sf001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(results[0], results[1], rel=1e-9)


def test_shuffled_join_beyond_the_broadcast_bound_gives_the_same_rows(spark, odd):
    broadcast = spark_result(EnergyAnalysis.from_folder(spark, odd).enriched)
    bound = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        shuffled = EnergyAnalysis.from_folder(spark, odd).enriched
        plan = shuffled._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert_same_rows(spark_result(shuffled), broadcast)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", bound)
