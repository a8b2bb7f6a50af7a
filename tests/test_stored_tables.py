"""Stored tables: jobs that run at once, catalog tables, and inputs that change or lack columns."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from wattline.plans import jobs
from wattline.sources.export import export_table, read_export
from wattline.sources.tables import SLOTS, TableStore


def _rows(df):
    return sorted(map(str, df.collect()))


def test_storing_jobs_can_run_at_once(spark, sf001):
    storing = [jobs.energy_trends, jobs.efficiency_priority, jobs.energy_dashboard_tables]
    in_turn = [_rows(job(spark, sf001)) for job in storing]
    with ThreadPoolExecutor(len(storing)) as pool:
        at_once = list(pool.map(lambda job: _rows(job(spark, sf001)), storing))
    assert at_once == in_turn
    assert spark.table("wattline.daily_trend").count() == len(in_turn[0])


def test_pareto_keeps_every_excess_row(spark, sf001):
    assert jobs.pareto_cumulative(spark, sf001).count() == jobs.excess_energy(spark, sf001).count()


def _copy_inputs(spark, source, target, readings):
    for name in ("building_metadata", "weather_hourly"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    readings.write.mode("overwrite").parquet(f"{target}/meter_readings.parquet")


def test_missing_key_column_stops_the_job(spark, sf001, scratch):
    readings = spark.read.parquet(f"{sf001}/meter_readings.parquet")
    _copy_inputs(spark, sf001, scratch, readings.drop("utility"))
    output = os.path.join(scratch, "out")
    with pytest.raises(ValueError, match="utility"):
        jobs.clean_meter_readings(spark, scratch, output)
    assert not os.path.exists(output)


def test_changed_input_gives_new_results(spark, sf001, scratch):
    readings = spark.read.parquet(f"{sf001}/meter_readings.parquet")
    _copy_inputs(spark, sf001, scratch, readings)
    before = _rows(jobs.monthly_totals(spark, scratch))
    readings.where(F.col("month") != 2).write.mode("overwrite").parquet(f"{scratch}/meter_readings.parquet")
    assert _rows(jobs.monthly_totals(spark, scratch)) != before


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_exports_keep_outer_spaces_and_microseconds(spark, scratch, fmt):
    df = spark.sql("SELECT 'GAS ' AS utility, TIMESTAMP '2025-01-02 03:04:05.678901' AS at")
    export_table(df, f"{scratch}/{fmt}", fmt)
    assert read_export(df, f"{scratch}/{fmt}", fmt).collect() == df.collect()


def test_tables_of_a_run_switch_together_and_folders_stay_few(spark, scratch):
    for run in range(10):
        with TableStore(spark, scratch) as store:
            store.write(spark.range(run), "first")
            store.write(spark.range(run), "second")
            assert run == 0 or TableStore(spark, scratch).read("first").count() == run - 1
    assert [TableStore(spark, scratch).read(name).count() for name in ("first", "second")] == [9, 9]
    assert spark.table("wattline.second").count() == 9
    for name in ("first", "second"):
        assert len([f for f in os.listdir(f"{scratch}/{name}") if not f.startswith((".", "_"))]) == SLOTS


def test_a_stopped_run_changes_no_table(spark, scratch):
    with TableStore(spark, scratch) as store:
        store.write(spark.range(3), "first")
    with pytest.raises(RuntimeError), TableStore(spark, scratch) as store:
        store.write(spark.range(5), "first")
        raise RuntimeError("stopped")
    assert TableStore(spark, scratch).read("first").count() == 3


def test_only_parts_written_change(spark, scratch):
    # Names made up for the test: ones that look like dates or numbers, or need escaping in paths.
    with TableStore(spark, scratch) as store:
        store.write(spark.createDataFrame([("2025-01", 1), ("007", 2), ("a/b=c d", 3)], "part string, n int"), "t", by="part")
    with TableStore(spark, scratch) as store:
        written = store.write(store.read("t", ["007"]).selectExpr("part", "n + 10 AS n"), "t", by="part")
        assert written.collect() == [("007", 12)]
    assert sorted(map(tuple, TableStore(spark, scratch).read("t").collect())) == [("007", 12), ("2025-01", 1), ("a/b=c d", 3)]


def test_reading_an_unknown_table_fails(spark, scratch):
    with pytest.raises(ValueError, match="no table 'missing'"):
        TableStore(spark, scratch).read("missing")
