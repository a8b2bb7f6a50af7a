"""Hand-built edge cases for the operators, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from wattline import schemas
from wattline.functions.numeric import parse_plain_decimal, positive_area
from wattline.functions.text import name_key, strict_name_key
from wattline.functions.time import utc_day_start, utc_hour_of_day, utc_month_start, weekday_monday0
from wattline.operators import cleaning, efficiency, enrichment, insights, regression, reports, trends
from wattline.operators.ordering import with_row_number

UTC = dt.timezone.utc


def ts(*args) -> dt.datetime:
    return dt.datetime(*args, tzinfo=UTC)


def readings(spark, rows):
    """Meter readings from (sitename, utility, time, value) tuples; other columns filled."""
    full = [
        (1000 + i, 1, site, util, t, val, "kWh", 2025, 1, "meter_export_2025-01.csv", None)
        for i, (site, util, t, val) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.METER_READINGS)


def buildings(spark, rows):
    return spark.createDataFrame(rows, schemas.BUILDING_METADATA)


# --- name keys --------------------------------------------------------------


def test_name_key_examples(spark):
    df = spark.createDataFrame([("Arts&Crafts  Hall",), ("A-1",), (None,), ("North Hall.",)], "n string")
    got = [r[0] for r in df.select(name_key(F.col("n"))).collect()]
    assert got == ["arts and crafts hall", "a 1", None, "north hall "]


def test_strict_key_trims_and_blanks_to_null(spark):
    df = spark.createDataFrame([("North Hall.",), ("  ",), ("...",)], "n string")
    got = [r[0] for r in df.select(strict_name_key(F.col("n"))).collect()]
    assert got == ["north hall", None, None]


def test_trailing_period_misses_by_default_and_matches_when_strict(spark):
    r = readings(spark, [("North Hall.", "GAS", ts(2025, 1, 2), 1.0)])
    b = buildings(spark, [("North Hall", None, None, "100", "Main", 1.0, 2.0)])
    default = enrichment.site_building_matches(r.select("sitename"), b).count()
    strict = enrichment.site_building_matches(r.select("sitename"), b, strict=True).count()
    assert (default, strict) == (0, 1)


# --- parsing and rounding ---------------------------------------------------


def test_area_parsing(spark):
    df = spark.createDataFrame([(" 12.5 ",), ("12,345.6",), ("n/a",), ("0",), ("-5",), (None,), ("1e5",)], "a string")
    got = [tuple(r) for r in df.select(parse_plain_decimal(F.col("a")), positive_area(F.col("a"))).collect()]
    assert got == [(12.5, 12.5), (None, None), (None, None), (0.0, None), (-5.0, None), (None, None), (None, None)]


def test_round_half_up_on_decimal_text(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-1.005,), (2.5,), (None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(F.round(F.col("x"), 2)).collect()]
    assert got[:5] == [1.01, 2.68, -1.01, 2.5, None]
    assert got[5] != got[5]


# --- UTC calendar helpers ---------------------------------------------------


def test_utc_buckets_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(ts(2025, 3, 31, 23, 30),)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(
            utc_day_start(F.col("t")).alias("d"),
            utc_month_start(F.col("t")).alias("m"),
            utc_hour_of_day(F.col("t")).alias("h"),
            weekday_monday0(F.col("t")).alias("w"),
        ).first()
        d, m = row["d"], row["m"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert d.timestamp() == ts(2025, 3, 31).timestamp()
    assert m.timestamp() == ts(2025, 3, 1).timestamp()
    assert (row["h"], row["w"]) == (23, 0)


def test_weekday_monday_zero(spark):
    df = spark.createDataFrame([(ts(2024, 1, 1, 12),), (ts(2024, 1, 7, 12),)], "t timestamp")
    assert [r[0] for r in df.select(weekday_monday0(F.col("t"))).collect()] == [0, 6]


# --- cleaning ---------------------------------------------------------------


def test_cleaning_drops_null_nan_and_null_time(spark):
    r = readings(
        spark,
        [
            ("A", "GAS", ts(2025, 1, 2), None),
            ("A", "GAS", ts(2025, 1, 2), float("nan")),
            ("A", "GAS", None, 1.0),
            ("A", "GAS", ts(2025, 1, 2), 0.0),
            ("A", "GAS", ts(2025, 1, 2), -1.0),
        ],
    )
    assert cleaning.clean_readings(r).count() == 2
    assert cleaning.standardize_readings(r).count() == 4


def test_missing_key_column_is_named(spark):
    r = readings(spark, [("A", "GAS", ts(2025, 1, 2), 1.0)]).drop("utility")
    with pytest.raises(ValueError, match="utility"):
        cleaning.clean_readings(r)


def test_period_is_half_open(spark):
    r = readings(spark, [("A", "GAS", ts(2025, 4, 30, 23, 59, 59), 1.0), ("A", "GAS", ts(2025, 5, 1), 1.0)])
    kept = cleaning.filter_period(r).collect()
    assert [x["readingtime"].replace(tzinfo=None) for x in kept] == [dt.datetime(2025, 4, 30, 23, 59, 59)]


def test_cleaning_audit_totals(spark):
    r = readings(spark, [("A", "GAS", ts(2025, 1, 2), None), ("A", "GAS", ts(2025, 1, 2), 1.0)])
    rows = {x["source_file"]: x for x in cleaning.cleaning_audit(r).collect()}
    assert rows[None]["n_raw"] == 2 and rows[None]["n_clean"] == 1 and rows[None]["missing_readingvalue"] == 1


# --- joins ------------------------------------------------------------------


def test_record_with_three_equal_names_gives_one_row(spark):
    r = readings(spark, [("Oak Hall", "GAS", ts(2025, 1, 2), 1.0)])
    b = buildings(spark, [("Oak Hall", "Oak Hall", "OAK HALL", "100", "Main", 1.0, 2.0)])
    w = spark.createDataFrame([], schemas.WEATHER_HOURLY)
    assert enrichment.enrich_readings(r, b, w).count() == 1


def test_shared_alias_duplicates_readings_but_not_trends(spark):
    r = readings(spark, [("OAK", "GAS", ts(2025, 1, 2), 1.0)])
    b = buildings(
        spark,
        [("Oak Hall", None, "Oak", "100", "Main", 1.0, 2.0), ("Oak Annex", None, "Oak", "50", "Main", 1.0, 2.0)],
    )
    w = spark.createDataFrame([], schemas.WEATHER_HOURLY)
    assert enrichment.enrich_readings(r, b, w).count() == 2
    daily = trends.daily_trend(cleaning.trend_readings(r)).collect()
    assert [(x["total_usage"], x["n_readings"]) for x in daily] == [(1.0, 1)]


def test_weather_matches_by_exact_hour(spark):
    r = readings(spark, [("A", "GAS", ts(2025, 1, 2, 10, 59), 1.0), ("A", "GAS", ts(2025, 1, 2, 11, 0), 1.0)])
    b = buildings(spark, [])
    w = spark.createDataFrame(
        [(ts(2025, 1, 2, 10, 0), 5.0, 50.0, 3.0, 0.0, 1.0, 10.0, 40.0, -83.0, "w")], schemas.WEATHER_HOURLY
    )
    got = sorted((x["readingtime"].minute, x["temperature_2m"]) for x in enrichment.enrich_readings(r, b, w).collect())
    assert got == [(0, None), (59, 5.0)]


# --- dimension --------------------------------------------------------------


def test_dimension_takes_largest_valid_area(spark):
    m = spark.createDataFrame(
        [("S", None, "Main"), ("S", "100", "North"), ("S", "200", None), ("S", "200", "East"), ("T", "0", "x"), ("U", "-5", "x"), ("V", "n/a", "x")],
        "sitename string, grossarea string, campusname string",
    )
    got = [tuple(r) for r in enrichment.building_dimension(m).collect()]
    assert got == [("S", 200.0, "East")]


# --- excess and Pareto ------------------------------------------------------


def _eff(spark, rows):
    return spark.createDataFrame(rows, "month string, sitename string, utility string, energy_per_sqm double, square_meters double")


def test_excess_against_baseline(spark):
    eff = _eff(spark, [("m", "a", "G", 1.0, 10.0), ("m", "b", "G", 2.0, 10.0), ("m", "c", "G", 3.0, 10.0)])
    base = efficiency.mean_intensity(eff)
    out = efficiency.excess_energy(efficiency.inefficiency_ratio(eff, base), base).collect()
    assert [(r["sitename"], r["excess_energy_kwh"]) for r in out] == [("c", 10.0)]


def _pareto(spark, values, buckets=4):
    df = spark.createDataFrame([(f"s{i}", float(v)) for i, v in enumerate(values)], "sitename string, excess_energy_kwh double")
    return efficiency.pareto_cumulative(df, buckets=buckets)


@pytest.mark.parametrize(
    "values, pcts, kept",
    [([50, 30, 20], [50, 80, 100], 2), ([50, 20, 20, 10], [50, 90, 90, 100], 1), ([90, 10], [90, 100], 0)],
)
def test_pareto_ties_and_cutoff(spark, values, pcts, kept):
    p = _pareto(spark, values)
    got = sorted((r["cumulative_pct"] for r in p.collect()))
    assert got == pytest.approx(sorted(pcts))
    assert efficiency.priority_rows(p, 80).count() == kept


def test_pareto_include_crossing(spark):
    p = _pareto(spark, [50, 20, 20, 10])
    assert efficiency.priority_rows(p, 80, include_crossing=True).count() == 3


def test_distributed_pareto_equals_single_window(spark):
    import random

    rnd = random.Random(7)
    values = [round(rnd.lognormvariate(3, 2), 3) for _ in range(3000)] + [5.0] * 200
    got = {r["sitename"]: r["cumulative_excess_kwh"] for r in _pareto(spark, values, buckets=16).collect()}
    total = sum(values)
    for i, v in enumerate(values[:300]):
        want = sum(x for x in values if x >= v)
        assert got[f"s{i}"] == pytest.approx(want, rel=1e-9)
    assert max(got.values()) == pytest.approx(total, rel=1e-12)


def test_flag_priority_keeps_row_count(spark):
    daily = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "sitename string, d int")
    prio = spark.createDataFrame([("a",), ("a",), ("a",)], "sitename string")
    out = efficiency.flag_priority(daily, prio).collect()
    assert sorted((r["sitename"], r["is_priority"]) for r in out) == [("a", 1), ("a", 1), ("b", 0)]


# --- positions and insights -------------------------------------------------


def test_row_numbers_match_a_sort(spark):
    rows = [(f"s{i:03d}", float(i % 17)) for i in range(300)] + [("null site", None)]
    df = spark.createDataFrame(rows, "sitename string, v double")
    got = {r["sitename"]: r["position"] for r in with_row_number(df, "v", ["sitename"], buckets=8).collect()}
    want = sorted(rows, key=lambda x: (x[1] is None, -(x[1] or 0), x[0]))
    assert [got[s] for s, _ in want] == list(range(1, len(rows) + 1))


def test_day_over_day_and_moving_average(spark):
    kpis = spark.createDataFrame(
        [(ts(2025, 1, 1), 10.0), (ts(2025, 1, 2), 20.0), (ts(2025, 1, 10), 40.0)], "day timestamp, total_usage double"
    )
    dod = [r["pct_change"] for r in insights.day_over_day(kpis).collect()]
    mov = [r["moving_avg"] for r in insights.moving_average(kpis, 7).collect()]
    assert dod == [None, 100.0, None]
    assert mov == [10.0, 15.0, 40.0]


def test_constant_temperature_gives_null_correlation(spark):
    r = readings(spark, [("A", "GAS", ts(2025, 1, 2, h), float(h)) for h in range(5)])
    w = spark.createDataFrame(
        [(ts(2025, 1, 2, h), 5.0, 50.0, 3.0, 0.0, 1.0, 10.0, 40.0, -83.0, "w") for h in range(5)], schemas.WEATHER_HOURLY
    )
    out = insights.weather_correlation(cleaning.trend_readings(r), w).collect()
    assert [(x["n_hours"], x["correlation"]) for x in out] == [(5, None)]


def test_median_even_count(spark):
    summary = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 10.0), ("d", 4.0)], "sitename string, avg_energy_per_sqm double")
    row = insights.intensity_spread(summary).first()
    assert (row["median_intensity"], row["max_to_min"], row["max_to_median"]) == (3.0, 10.0, pytest.approx(10 / 3))


# --- reports ----------------------------------------------------------------


def test_gwh_rounding_and_accuracy(spark):
    kpis = spark.createDataFrame([(ts(2025, 1, 1), 3, 2_500_000.0, 1.234)], "day timestamp, n_buildings long, total_usage double, avg_energy_per_sqm double")
    assert reports.recent_days(kpis).first()["total_GWh"] == 2.5
    errs = spark.createDataFrame([("a", 0.0, 1.0, 1.0, 1.0), ("b", 2.0, 1.0, 3.0, 3.0)], "sitename string, avg_actual double, avg_predicted double, mae double, rmse double")
    got = {r["sitename"]: r["accuracy_pct"] for r in reports.model_accuracy(errs).collect()}
    assert got == {"a": None, "b": -50.0}


def test_error_histogram_buckets(spark):
    e = spark.createDataFrame([(0.0,), (9.99,), (10.0,), (1e12,)], "abs_error double")
    got = [tuple(r) for r in regression.error_histogram(e, 10).collect()]
    assert got == [(0, 2), (10, 1), (1_000_000_000_000, 1)]


def test_sample_is_seeded(spark):
    usage = spark.createDataFrame(
        [(f"s{i}", "B", "C", "10", "GAS", float(i + 1), 1) for i in range(40)],
        "sitename string, buildingname string, campusname string, grossarea string, utility string, usage double, readings long",
    )
    first = [r["building_name"] for r in reports.sample_sites(usage, 10, 42).collect()]
    again = [r["building_name"] for r in reports.sample_sites(usage, 10, 42).collect()]
    assert first == again and len(set(first)) == 10


# --- regression -------------------------------------------------------------


def test_exact_linear_label_is_recovered(spark):
    rows = []
    for i in range(60):
        x1, x2, x3, x4 = float(i), float((i * 7) % 11), float(i % 7), float(i % 2)
        rows.append(Row(square_meters=x1, n_readings=x2, day_of_week=x3, is_priority=x4, energy_per_sqm=3 + 2 * x1 - x2 + 0.5 * x3 + 4 * x4))
    fit = regression.fit_linear_model(spark.createDataFrame(rows))
    assert fit.coefficients == pytest.approx((2.0, -1.0, 0.5, 4.0), abs=1e-8)
    assert fit.intercept == pytest.approx(3.0, abs=1e-8)


def test_constant_feature_gets_zero(spark):
    rows = [Row(square_meters=float(i), n_readings=float(i * i % 13), day_of_week=float(i % 7), is_priority=1.0, energy_per_sqm=float(i) * 2 + 1) for i in range(30)]
    fit = regression.fit_linear_model(spark.createDataFrame(rows))
    assert fit.coefficients[3] == 0.0
    assert fit.coefficients[0] == pytest.approx(2.0, abs=1e-8)


def test_delivery_audit_counts(spark):
    jan, feb, mar = (f"meter_export_2025-0{m}.csv" for m in (1, 2, 3))
    t = ts(2025, 1, 5, 3)
    rows = [
        (1, 1, "A", "GAS", t, 1.0, "kWh", 2025, 1, jan, None),
        (1, 1, "A", "GAS", t, 1.0, "kWh", 2025, 1, jan, None),  # exact repeat in the same file
        (1, 1, "A", "GAS", t, 1.0, "kWh", 2025, 1, feb, None),  # resent, same value, late
        (2, 1, "A", "GAS", t, 5.0, "kWh", 2025, 1, jan, None),
        (2, 1, "A", "GAS", t, 6.0, "kWh", 2025, 1, feb, None),  # resent, corrected, late
        (3, 1, "A", "GAS", ts(2025, 2, 1), 1.0, "kWh", 2025, 2, feb, None),
        (2, 1, "A", "GAS", t, 6.0, "kWh", 2025, 1, mar, None),  # the correction resent, late
    ]
    out = {r["source_file"]: r for r in cleaning.delivery_audit(spark.createDataFrame(rows, schemas.METER_READINGS)).collect()}
    assert (out[jan]["n_rows"], out[jan]["exact_repeats"], out[jan]["late_rows"]) == (3, 1, 0)
    assert (out[feb]["resent_same"], out[feb]["resent_corrected"], out[feb]["late_rows"]) == (1, 1, 2)
    assert (out[mar]["resent_same"], out[mar]["resent_corrected"], out[mar]["late_rows"]) == (1, 0, 1)
    assert out[None]["n_rows"] == 7


# --- sources ----------------------------------------------------------------


def test_csv_months_with_different_headers_align_by_name(spark, scratch):
    import os

    from wattline.sources.readers import read_meter_readings

    # made-up monthly exports: the second file reorders columns and adds one
    with open(os.path.join(scratch, "meter_export_2025-01.csv"), "w") as f:
        f.write("meterid,siteid,sitename,utility,readingtime,readingvalue,readingunits,year,month,source_file\n")
        f.write("1,10,Oak Hall,GAS,2025-01-02T03:00:00Z,1.5,therms,2025,1,meter_export_2025-01.csv\n")
    with open(os.path.join(scratch, "meter_export_2025-03.csv"), "w") as f:
        f.write("sitename,meterid,siteid,utility,readingvalue,readingtime,readingunits,year,month,source_file,meterlabel\n")
        f.write('"Elm, North",2,20,STEAM,n/a,2025-03-01T00:00:00Z,lbs,2025,3,meter_export_2025-03.csv,main\n')
    df = read_meter_readings(spark, [os.path.join(scratch, "meter_export_*.csv")], fmt="csv")
    rows = sorted(df.collect(), key=lambda r: r["meterid"])
    assert [(r["sitename"], r["readingvalue"], r["meterlabel"]) for r in rows] == [("Oak Hall", 1.5, None), ("Elm, North", None, "main")]
    assert rows[0]["readingtime"].timestamp() == ts(2025, 1, 2, 3).timestamp()


def test_unique_keeps_one_record_and_one_weather_row(spark):
    r = readings(spark, [("OAK", "GAS", ts(2025, 1, 2, 10, 5), 1.0)])
    b = buildings(
        spark,
        [("Oak Hall", None, "Oak", "100", "Main", 1.0, 2.0), ("Oak Annex", None, "Oak", "50", "Main", 1.0, 2.0)],
    )
    obs = (ts(2025, 1, 2, 10, 0), 5.0, 50.0, 3.0, 0.0, 1.0, 10.0, 40.0, -83.0, "w")
    w = spark.createDataFrame([obs, obs], schemas.WEATHER_HOURLY)
    assert enrichment.enrich_readings(r, b, w).count() == 4
    rows = enrichment.enrich_readings(r, b, w, unique=True).collect()
    assert [(x["buildingname"], x["temperature_2m"]) for x in rows] == [("Oak Hall", 5.0)]


def test_command_line_runs_a_query(spark, scratch, data_root):
    import os

    from wattline.cli import main, query_names

    assert "top_inefficient_buildings" in query_names()
    out = os.path.join(scratch, "top")
    assert main(["query", "top_inefficient_buildings", "--input", os.path.join(data_root, "sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_exports_quote_text_keep_nulls_and_write_utc(spark, scratch):
    import glob
    import json
    import os

    from wattline.sources.export import export_table, read_export

    # made-up rows with awkward text for the test
    df = spark.createDataFrame(
        [("Hall, North", 'The "Annex"', ts(2025, 1, 2, 3, 4, 5), 1.5), (None, "plain", None, None)],
        "sitename string, note string, day timestamp, value double",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        for fmt in ("csv", "json"):
            path = os.path.join(scratch, fmt)
            export_table(df, path, fmt)
            assert sorted(map(tuple, read_export(df, path, fmt).collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    csv_text = "".join(open(f).read() for f in glob.glob(os.path.join(scratch, "csv", "part-*")))
    assert '"Hall, North"' in csv_text and '"The ""Annex"""' in csv_text and "2025-01-02T03:04:05.000000Z" in csv_text
    lines = [json.loads(x) for f in glob.glob(os.path.join(scratch, "json", "part-*")) for x in open(f) if x.strip()]
    assert {"sitename": "Hall, North", "note": 'The "Annex"', "day": "2025-01-02T03:04:05.000000Z", "value": 1.5} in lines


def test_exact_percentiles_match_the_sketch_on_small_groups(spark):
    from wattline.operators import summaries

    rows = [(ts(2025, 1, 1 + i % 28), f"s{i % 3}", "GAS", 1.0, 1, 10.0, "C", float(i)) for i in range(90)]
    daily_eff = spark.createDataFrame(
        rows,
        "day timestamp, sitename string, utility string, total_usage double, n_readings long, square_meters double, campusname string, energy_per_sqm double",
    )
    approx = {r["sitename"]: r["p95_energy_per_sqm"] for r in summaries.building_summary(daily_eff).collect()}
    exact = {r["sitename"]: r["p95_energy_per_sqm"] for r in summaries.building_summary(daily_eff, exact=True).collect()}
    assert approx == exact
