"""Global positions and running sums without a single-partition window.

``Window.orderBy(...)`` with no ``partitionBy`` moves every row into one task.
These helpers instead cut the value range into buckets at approximate
quantiles (a mergeable sketch, computed map-side), count or sum each bucket,
turn the bucket totals into offsets over a table of at most ``buckets`` rows,
and finish with a window partitioned by bucket. Equal values always share a
bucket, so ties are handled exactly as a global window would.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage


def bounds_ahead(value: Column, bounds: str, n_bounds: int, descending: bool) -> Column:
    """How many of the quantile bounds come before ``value`` in the given order.

    Written as a sum of comparisons rather than a lambda over the array, which
    would stop Spark from reusing the exchanges this plan shares.
    """
    terms = [F.lit(0)]
    for i in range(1, n_bounds + 1):
        b = F.element_at(F.col(bounds), i)
        terms.append(F.when(b > value if descending else b < value, 1).otherwise(0))
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def quantile_bucket(df: DataFrame, value_col: str, buckets: int, descending: bool) -> DataFrame:
    """Adds ``_bucket``: 0 for the first values in the requested order.

    Nulls go to bucket ``buckets``, after every value.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(value_col, probs, 10000).alias("_bounds"))
    v = F.col(value_col)
    ahead = bounds_ahead(v, "_bounds", len(probs), descending)
    return (
        df.crossJoin(F.broadcast(bounds))
        .withColumn("_bucket", F.when(v.isNull(), F.lit(buckets)).otherwise(ahead))
        .drop("_bounds")
    )


def _bucket_offsets(bucketed: DataFrame, measure: Column) -> DataFrame:
    per_bucket = bucketed.groupBy("_bucket").agg(measure.alias("_m"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return per_bucket.select(
        "_bucket",
        F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_offset"),
        F.sum("_m").over(Window.partitionBy()).alias("_total"),
    )


def with_row_number(
    df: DataFrame,
    value_col: str,
    tiebreak: list[str],
    out_col: str = "position",
    descending: bool = True,
    buckets: int = 64,
) -> DataFrame:
    """Adds ``out_col``: 1, 2, 3 ... by ``value_col`` (nulls last), ties by ``tiebreak``.

    The rows are stored first, so that every step sees the same values.
    """
    df = store_stage(df)
    bucketed = quantile_bucket(df, value_col, buckets, descending)
    offsets = _bucket_offsets(bucketed, F.count(F.lit(1)))
    v = F.col(value_col).desc_nulls_last() if descending else F.col(value_col).asc_nulls_last()
    inside = Window.partitionBy("_bucket").orderBy(v, *[F.col(c) for c in tiebreak])
    return (
        bucketed.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, (F.col("_offset") + F.row_number().over(inside)).cast("int"))
        .drop("_bucket", "_offset", "_total")
    )
