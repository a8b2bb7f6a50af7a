"""Every job with reference SQL returns the same rows as DuckDB running it.

Runs at sf0.01 and on the copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import inspect

import pytest

from compare import assert_same_rows, duckdb_result, spark_result
from wattline.plans import jobs, metering, refresh
from wattline.plans.sql import reference_sql, reference_sql_texts

# Queries whose rows come in a defined order on a unique key.
ORDERED = {
    "hourly_trend", "hourly_efficiency", "kpi_series", "monthly_totals", "hourly_profile",
    "energy_dashboard_tables", "day_over_day", "moving_average", "hourly_patterns", "recent_days",
    "rank_tiers", "campus_ranking",
}


def _job(name: str):
    for module in (jobs, metering, refresh):
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    return None


BATCH_QUERIES = sorted(n for n in reference_sql_texts() if _job(n) is not None)


def _run(spark, name: str, folder: str, scratch: str):
    fn = _job(name)
    if "output" in inspect.signature(fn).parameters:
        return fn(spark, folder, output=scratch)
    return fn(spark, folder)


@pytest.mark.parametrize("name", BATCH_QUERIES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, scratch, name, which):
    folder = request.getfixturevalue(which)
    got = spark_result(_run(spark, name, folder, scratch))
    want = duckdb_result(reference_sql(name), folder)
    assert_same_rows(got, want, ordered=name in ORDERED)
