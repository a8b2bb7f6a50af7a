"""Comparing a Spark result with a DuckDB result of the same query.

Values are compared as Python objects, so NULL and NaN stay distinct.
Timestamps are compared as UTC instants; doubles with a relative tolerance,
since sums of doubles depend on the order rows are added in.
"""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

INPUT_TABLES = ("meter_readings", "register_readings", "meter_directory", "building_metadata", "weather_hourly")


def duckdb_result(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_normalise(v) for v in row) for row in cur.fetchall()]


def spark_result(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_normalise(v) for v in row) for row in df.collect()]


def _normalise(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{v:.6e}"))
        else:
            key.append((1, str(v)))
    return tuple(key)


def values_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    numeric = (int, float)
    if isinstance(a, numeric) and isinstance(b, numeric) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark: tuple, duck: tuple, ordered: bool = False, rel: float = 1e-9) -> None:
    (scols, left), (dcols, right) = spark, duck
    assert [c.lower() for c in scols] == [c.lower() for c in dcols], (scols, dcols)
    assert len(left) == len(right), f"{len(left)} rows from Spark, {len(right)} from DuckDB"
    if not ordered:
        left, right = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        for col, x, y in zip(scols, a, b):
            assert values_equal(x, y, rel), f"row {i} column {col}: spark={x!r} duckdb={y!r}"
