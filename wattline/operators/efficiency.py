"""Energy per square metre, baselines, excess energy and the Pareto cut.

Scalars such as the baseline stay one-row DataFrames joined back onto the
rows, so a whole stage remains one plan: nothing is collected to the driver
and re-sent as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.numeric import safe_div
from wattline.functions.stages import store_stage
from wattline.operators.ordering import quantile_bucket


def add_intensity(trend: DataFrame, dimension: DataFrame) -> DataFrame:
    """Trend rows with their site's area, campus and ``energy_per_sqm``.

    Sites without a dimension row are dropped (inner join). The dimension has
    one row per site; adaptive execution broadcasts it when its measured size
    is small and otherwise keeps a shuffled join.
    """
    joined = trend.join(dimension, "sitename", "inner")
    cols = [c for c in trend.columns] + ["square_meters", "campusname"]
    return joined.select(*cols).withColumn(
        "energy_per_sqm", safe_div(F.col("total_usage"), F.col("square_meters"))
    )


def total_area(dimension: DataFrame) -> DataFrame:
    """One row: the summed floor area of all sites with an area."""
    return dimension.agg(F.sum("square_meters").alias("total_area"))


def mean_intensity(efficiency: DataFrame, name: str = "baseline", by: list[str] | None = None) -> DataFrame:
    """The unweighted mean ``energy_per_sqm``: one row, or one row per ``by`` group.

    Utilities are measured in different units, so ``by=["utility"]`` gives a
    baseline per unit instead of pooling them.
    """
    if by:
        return efficiency.groupBy(*by).agg(F.avg("energy_per_sqm").alias(name))
    return efficiency.agg(F.avg("energy_per_sqm").alias(name))


def hourly_efficiency(hourly: DataFrame, dimension: DataFrame) -> DataFrame:
    """Hour-of-day usage divided by the total floor area of all sites."""
    return (
        hourly.crossJoin(F.broadcast(total_area(dimension)))
        .withColumn("energy_per_sqm", safe_div(F.col("total_energy"), F.col("total_area")))
        .select("hour", "total_energy", "energy_per_sqm")
    )


def intensity_baselines(monthly_eff: DataFrame, daily_eff: DataFrame, dimension: DataFrame) -> DataFrame:
    """One row: monthly and daily baselines and the total floor area."""
    return (
        mean_intensity(monthly_eff, "monthly_baseline")
        .crossJoin(mean_intensity(daily_eff, "daily_baseline"))
        .crossJoin(total_area(dimension))
    )


def baselines_by_utility(monthly_eff: DataFrame, daily_eff: DataFrame) -> DataFrame:
    """Per utility: the unweighted mean monthly and daily intensity, and how many rows each is taken over."""

    def means(rows: DataFrame, grain: str) -> DataFrame:
        return rows.groupBy("utility").agg(F.avg("energy_per_sqm").alias(f"{grain}_baseline"), F.count(F.lit(1)).alias(f"{grain}_rows"))

    return means(monthly_eff, "monthly").join(means(daily_eff, "daily"), "utility")


def inefficiency_ratio(monthly_eff: DataFrame, baseline: DataFrame) -> DataFrame:
    """Adds ``inefficiency_ratio`` = intensity / baseline; no threshold applied.

    ``baseline`` is a one-row frame with column ``baseline``.
    """
    return (
        monthly_eff.crossJoin(F.broadcast(baseline))
        .withColumn("inefficiency_ratio", safe_div(F.col("energy_per_sqm"), F.col("baseline")))
        .drop("baseline")
    )


def excess_energy(ratios: DataFrame, baseline: DataFrame) -> DataFrame:
    """Rows strictly above the baseline with excess intensity and energy."""
    return (
        ratios.crossJoin(F.broadcast(baseline))
        .withColumn("excess_energy_per_sqm", F.col("energy_per_sqm") - F.col("baseline"))
        .filter(F.col("excess_energy_per_sqm") > 0)
        .withColumn("excess_energy_kwh", F.col("excess_energy_per_sqm") * F.col("square_meters"))
        .drop("baseline")
    )


def pareto_cumulative(df: DataFrame, value_col: str = "excess_energy_kwh", buckets: int = 64) -> DataFrame:
    """Adds ``cumulative_excess_kwh`` and ``cumulative_pct``, largest value first.

    The cumulative value of a row is the sum over all rows whose value is at
    least its own, so tied rows share it (a RANGE frame). A single window over
    the whole table would run in one task; this is computed in parallel:

    1. rows with the same value are summed first, so a hot value is one row;
    2. the distinct values are cut into ``buckets`` ranges at approximate
       quantiles, largest values in bucket 0;
    3. the bucket totals (at most ``buckets`` rows) give each bucket's offset;
    4. a window partitioned by bucket adds the running sum inside it;
    5. each row takes the cumulative value of its own value.

    The rows are stored first: summed again on another machine, a double can
    differ in its last bits, and the row would not find its own value.
    """
    df = store_stage(df)
    x = F.col(value_col)
    sums = df.groupBy(x.alias("_x")).agg(F.sum(x).alias("_s"))
    bucketed = quantile_bucket(sums, "_x", buckets, descending=True).withColumnRenamed("_bucket", "_b")
    per_bucket = bucketed.groupBy("_b").agg(F.sum("_s").alias("_bs"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        "_b",
        F.coalesce(F.sum("_bs").over(before), F.lit(0.0)).alias("_offset"),
        F.sum("_bs").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_b").orderBy(F.col("_x").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cumulative = bucketed.join(F.broadcast(offsets), "_b").select(
        "_x",
        (F.col("_offset") + F.sum("_s").over(inside)).alias("cumulative_excess_kwh"),
        "_total",
    )
    return (
        df.join(cumulative, x == F.col("_x"), "inner")
        .withColumn("cumulative_pct", F.lit(100.0) * F.col("cumulative_excess_kwh") / F.col("_total"))
        .drop("_x", "_total")
    )


def priority_rows(pareto: DataFrame, cutoff: float = 80.0, include_crossing: bool = False) -> DataFrame:
    """Rows whose cumulative share is at most ``cutoff`` percent.

    The row that crosses the cutoff is left out unless ``include_crossing``;
    tied rows enter or miss together. If the largest row alone exceeds the
    cutoff, the result is empty.
    """
    if not include_crossing:
        return pareto.filter(F.col("cumulative_pct") <= cutoff)
    crossing = pareto.agg(F.min(F.when(F.col("cumulative_pct") > cutoff, F.col("cumulative_pct"))).alias("_crossing"))
    return (
        pareto.crossJoin(F.broadcast(crossing))
        .filter((F.col("cumulative_pct") <= cutoff) | (F.col("cumulative_pct") == F.col("_crossing")))
        .drop("_crossing")
    )


def priority_sites(priority: DataFrame) -> DataFrame:
    """Distinct site names with at least one priority row."""
    return priority.select("sitename").distinct()


def flag_priority(df: DataFrame, priority: DataFrame) -> DataFrame:
    """Adds ``is_priority`` 1/0: does the row's site have any priority row.

    A left join to the distinct priority sites, so the row count is unchanged.
    """
    flags = priority_sites(priority).withColumn("_flag", F.lit(1))
    return (
        df.join(flags, "sitename", "left")
        .withColumn("is_priority", F.coalesce(F.col("_flag"), F.lit(0)).cast("int"))
        .drop("_flag")
        .select(*df.columns, "is_priority")
    )


def flag_above_baseline(summary: DataFrame, baseline: DataFrame) -> DataFrame:
    """Sites whose mean intensity is strictly above the one-row ``baseline``."""
    return summary.crossJoin(F.broadcast(baseline)).select(
        "sitename",
        "avg_energy_per_sqm",
        F.coalesce(F.col("avg_energy_per_sqm") > F.col("baseline"), F.lit(False)).alias("above_baseline"),
    )
