"""Physical plans stay on the JVM and never pair rows by nested loops over data that grows."""

from __future__ import annotations

import re

import pytest

from wattline.operators import cleaning, trends
from wattline.plans import jobs
from wattline.sources.readers import InputPaths, read_meter_readings

QUERIES = [
    "top_inefficient_buildings", "priority_flags", "pareto_cumulative", "rank_tiers", "intensity_spread",
    "join_coverage", "top_consumers", "baseline_alerts", "weather_correlation", "sample_sites",
    "building_directory", "site_map_layer", "model_evaluation", "duplicate_readings_audit",
]


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_and_no_cartesian_product(spark, sf001, name):
    plan = final_plan(getattr(jobs, name)(spark, sf001))
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF", plan)
    assert "CartesianProduct" not in plan
    for line in plan.splitlines():
        if "BroadcastNestedLoopJoin" in line:
            assert "Cross" in line and "BuildRight" in line, line


def test_period_filter_and_column_pruning_reach_the_scan(spark, sf001):
    readings = read_meter_readings(spark, InputPaths.in_folder(sf001).readings)
    physical = trends.daily_trend(cleaning.trend_readings(readings))._jdf.queryExecution().sparkPlan()
    leaves = physical.collectLeaves()
    scans = [leaves.apply(i) for i in range(leaves.size()) if "FileSourceScan" in leaves.apply(i).getClass().getName()]
    assert len(scans) == 1
    meta = scans[0].metadata()
    pushed, schema = meta.get("PushedFilters").get(), meta.get("ReadSchema").get()
    assert "GreaterThanOrEqual(readingtime" in pushed and "LessThan(readingtime" in pushed
    assert "meterlabel" not in schema and "source_file" not in schema
