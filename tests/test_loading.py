"""Loading CSV deliveries, with awkward values made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wattline import schemas
from wattline.plans import jobs
from wattline.plans.load import load_csv_folder
from wattline.sources.export import export_csv
from wattline.sources.readers import expand_paths, read_csv_files, read_csv_raw
from wattline.streaming import csv_exports


def _deliver(spark, source, folder, readings):
    for name in ("building_metadata", "weather_hourly"):
        export_csv(spark.read.parquet(f"{source}/{name}.parquet"), f"{folder}/{name}.csv")
    for name, df in readings.items():
        export_csv(df, f"{folder}/meter_readings/{name}")


def test_awkward_text_survives(spark, odd, scratch):
    texts = ["", None, " padded ", "a,b", 'say "x"', "two\nlines", "cr\r\nlf", "\\", '"', "#1", "é"]
    rows = [(i, 1, t, "GAS", None, float("nan"), "kWh", 2025, 1, "x.csv", t) for i, t in enumerate(texts)]
    _deliver(spark, odd, scratch, {"x.csv": spark.createDataFrame(rows, schemas.METER_READINGS).drop("source_file")})
    got = load_csv_folder(spark, scratch, f"{scratch}/out").orderBy("meterid").collect()
    assert [r.sitename for r in got] == texts and [r.meterlabel for r in got] == texts
    assert {(str(r.readingvalue), r.source_file) for r in got} == {("nan", "x.csv")}


def test_times_without_offset_are_utc_and_bad_values_null(spark, odd, scratch):
    rows = [(1, "2025-01-02 03:04:05.678901", "1.5"), (2, "2025-01-02T03:04:05+02:00", "n/a"), (3, "soon", "2"), (4, "2025-01-02", "3")]
    df = spark.createDataFrame(rows, "meterid long, readingtime string, readingvalue string").selectExpr("*", "'S' AS sitename", "'GAS' AS utility")
    _deliver(spark, odd, scratch, {"a.csv": df})
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        got = load_csv_folder(spark, scratch, f"{scratch}/out").selectExpr("meterid", "unix_micros(readingtime)", "readingvalue").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    day = 1735776000 * 1_000_000
    assert sorted(map(tuple, got)) == [
        (1, day + 11045678901, 1.5), (2, day + 3845000000, None), (3, None, 2.0), (4, day, 3.0),
    ]


def test_missing_key_column_stops_the_load(spark, odd, scratch):
    readings = spark.read.parquet(f"{odd}/meter_readings.parquet").drop("utility", "source_file")
    _deliver(spark, odd, scratch, {"a.csv": readings})
    with pytest.raises(ValueError, match="utility"):
        load_csv_folder(spark, scratch, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")


def test_jobs_read_the_loaded_tables(spark, odd, scratch):
    _deliver(spark, odd, scratch, {"a.csv": spark.read.parquet(f"{odd}/meter_readings.parquet")})
    loaded = load_csv_folder(spark, scratch, f"{scratch}/out")
    assert spark.table("wattline.meter_readings").count() == loaded.count()
    for job in (jobs.enrich_readings, jobs.top_inefficient_buildings):
        assert sorted(map(str, job(spark, f"{scratch}/out").collect())) == sorted(map(str, job(spark, odd).collect()))


def _partitions(df):
    return df.rdd.getNumPartitions()


def test_large_files_are_read_in_splits_unless_text_spans_lines(spark, scratch):
    rows = spark.range(20_000).selectExpr("id AS meterid", "'a \"quoted\", name' AS sitename", "id % 7 AS readingvalue")
    export_csv(rows.coalesce(1), f"{scratch}/plain.csv")
    export_csv(rows.selectExpr("meterid", "if(meterid = 9, 'two\nlines', sitename) AS sitename", "readingvalue").coalesce(1), f"{scratch}/spanning.csv")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        plain, spanning = (read_csv_raw(spark, [f"{scratch}/{name}.csv"]) for name in ("plain", "spanning"))
        assert _partitions(plain) > 4 and _partitions(spanning) == 1
        assert plain.count() == spanning.count() == 20_000
        assert sorted(map(tuple, plain.drop("source_file").collect())) == sorted((str(a), b, str(c)) for a, b, c in rows.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert spanning.where("meterid = 9").first().sitename == "two\nlines"


def test_quoted_text_in_another_encoding_leaves_a_file_its_splits(spark, scratch):
    path = f"{scratch}/latin.csv"
    with open(path, "w", encoding="latin-1", newline="") as file:
        # Made up; the first lines end in ways that only reading by line takes apart.
        file.write('meterid,sitename\r\n0,"Caf\xe9"\n   \n')
        file.writelines(f'{i},"Caf\xe9"\n' for i in range(1, 20_000))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
        got = read_csv_raw(spark, [path])
        assert _partitions(got) > 4
        assert sorted(int(r.meterid) for r in got.collect()) == list(range(20_000))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_parts_with_the_same_header_share_a_scan(spark, scratch):
    rows = spark.range(300).selectExpr("id AS meterid", "'Hall' AS sitename", "id % 7 AS readingvalue")
    export_csv(rows.where("meterid < 200").repartition(4), f"{scratch}/a/1.csv")
    export_csv(rows.where("meterid between 200 and 298").select("readingvalue", "sitename", "meterid").repartition(2), f"{scratch}/a/2.csv")
    export_csv(rows.where("meterid = 299").withColumn("sitename", F.lit("two\nlines")), f"{scratch}/a/3.csv")
    parts = expand_paths(spark, [f"{scratch}/a/*/part-*"])
    got = read_csv_files(spark, dict.fromkeys(parts, "a.csv"))
    assert len(parts) > 6 and got._jdf.queryExecution().executedPlan().toString().count("FileScan csv") == 3
    expected = [(str(i), "Hall" if i < 299 else "two\nlines", str(i % 7), "a.csv") for i in range(300)]
    assert sorted(map(tuple, got.select("meterid", "sitename", "readingvalue", "source_file").collect())) == sorted(expected)


def test_streamed_files_are_read_by_their_own_headers(spark, odd, scratch):
    readings = spark.read.parquet(f"{odd}/meter_readings.parquet")
    landing, table, progress = f"{scratch}/landing", f"{scratch}/table", f"{scratch}/progress"
    files = sorted(r[0] for r in readings.select("source_file").distinct().collect())
    loaded = 0
    for i, name in enumerate(files):
        columns = [c for c in readings.columns if c != "source_file" and (c != "meterlabel" or i > 1)]
        month = readings.where(readings.source_file == name).select(*columns[:: -1 if i % 2 else 1])
        # Some files arrive alone, others as a folder of parts.
        export_csv(month.repartition(1 + i % 2), f"{landing}/{name}")
        got = csv_exports.stream_csv_exports(spark, landing, table, progress)
        assert got.count() > loaded
        loaded = got.count()
    assert csv_exports.stream_csv_exports(spark, landing, table, progress).count() == loaded
    want = readings.selectExpr(*schemas.METER_READINGS.names)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_a_repeated_batch_leaves_finished_rows_alone(spark, scratch):
    landing = f"{scratch}/landing"
    export_csv(spark.createDataFrame([(1, "A")], "meterid long, sitename string"), f"{landing}/a.csv")
    for progress in ("first", "again"):
        # A new checkpoint starts again with the same batch, as after a stop before it was recorded.
        got = csv_exports.stream_csv_exports(spark, landing, f"{scratch}/table", f"{scratch}/{progress}")
        assert [(r.meterid, r.sitename, r.source_file, r.utility) for r in got.collect()] == [(1, "A", "a.csv", None)]
