"""Refitting the intensity model month by month, to test whether it predicts future use.

The model is fitted from stored sums of products (``regression.product_sums``),
kept per month and site. A refit adds up earlier months' sums and reads only
the rows of months that are new.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.functions.stages import store_stage
from wattline.functions.time import in_period, utc_date
from wattline.operators import regression
from wattline.operators.efficiency import flag_priority, priority_sites
from wattline.plans.analysis import EnergyAnalysis
from wattline.sources.tables import TableStore
from wattline.streaming.merge import read_daily_trend

MONTHS = ("2025-02-01", "2025-03-01", "2025-04-01", "2025-05-01")
SUMS = "model_sums"
_COLUMNS = (
    "month timestamp, n_train bigint, n_test bigint, intercept double, coef_square_meters double, coef_n_readings double, "
    "coef_day_of_week double, coef_is_priority double, rmse double, baseline_rmse double"
)


def update_sums(store: TableStore, features: DataFrame, changed: Collection[str] = ()) -> DataFrame:
    """Sum the products of months that ``store`` lacks, and again of those in ``changed``; returns all months' sums.

    Months are named by their first day, in the column ``period``.
    """
    known = sorted(store.parts(SUMS) - set(changed))
    new = features.withColumn("period", F.trunc(utc_date(F.col("day")), "month").cast("string")).where(~F.col("period").isin(known))
    store.write(regression.product_sums(new, ["period", "sitename"]), SUMS, by="period")
    return store.read(SUMS)


def _priority_before(a: EnergyAnalysis, daily: DataFrame, end: str) -> DataFrame:
    """Priority sites by the readings taken before ``end`` alone."""
    earlier = EnergyAnalysis(a.spark, a.inputs, period=(a.start, end), cutoff_pct=a.cutoff_pct)
    earlier.use("dimension", a.dimension)
    earlier.use("daily", daily.where(in_period(F.col("day"), a.start, end)))
    return store_stage(priority_sites(earlier.priority), "priority")


def refit_by_month(
    a: EnergyAnalysis, output: str | None = None, months: Sequence[str] = MONTHS, changed: Collection[str] = ()
) -> DataFrame:
    """For each month but the last bound in ``months``: fit on all earlier days, predict the month, and score it.

    Sums are kept under ``output``; name months whose readings changed since
    the last run in ``changed``.
    """
    daily = a.daily
    a.use("dimension", store_stage(a.dimension, "dimension"))
    efficiency = store_stage(a.daily_eff, "daily_efficiency")
    with TableStore(a.spark, output) as store:
        sums = update_sums(store, regression.model_features(efficiency.withColumn("is_priority", F.lit(0))), changed)

    rows = []
    for first, end in zip(months, months[1:]):
        start, end = f"{first}T00:00:00Z", f"{end}T00:00:00Z"
        priority = _priority_before(a, daily, start)
        fit, mean = regression.fit_from_sums(sums.where(F.col("period") < first), priority)
        test = regression.model_features(flag_priority(efficiency.where(in_period(F.col("day"), start, end)), priority))
        error, naive = (F.col(regression.LABEL) - guess for guess in (fit.prediction(), F.lit(mean)))
        scores = test.agg(F.count("*").alias("n"), F.sqrt(F.avg(error * error)).alias("rmse"), F.sqrt(F.avg(naive * naive)).alias("naive")).first()
        rows.append((first, fit.n_train, scores.n, fit.intercept, *fit.coefficients, scores.rmse, scores.naive))
    found = a.spark.createDataFrame(rows, _COLUMNS.replace("month timestamp", "month string"))
    return found.withColumn("month", F.concat("month", F.lit("T00:00:00Z")).cast("timestamp"))


def monthly_model_refit(spark: SparkSession, input_dir: str, output: str | None = None, trends: str | None = None) -> DataFrame:
    """Refit the intensity model before each month of the period and predict that month.

    With ``trends``, the root of trends kept up to date by
    ``wattline.streaming.merge``, days are read from there instead of from the
    readings.
    """
    a = EnergyAnalysis.from_folder(spark, input_dir)
    if trends:
        a.use("daily", read_daily_trend(spark, trends))
    return refit_by_month(a, output)
