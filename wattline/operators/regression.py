"""Linear model of daily energy per square metre, and its error tables.

The train/test split hashes each row's key with a seed, so it does not depend
on partitioning or row order and a rerun picks the same rows. Fitting uses
MLlib's normal-equation solver: executors sum the feature cross-products in
one pass and the driver solves a 5 x 5 system, so the cost grows with the
rows but the driver's share does not. A feature that is constant over the
training rows is left out of the fit and reported with coefficient 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.numeric import safe_div
from wattline.functions.time import utc_date, weekday_monday0
from wattline.operators.efficiency import flag_priority

FEATURES = ("square_meters", "n_readings", "day_of_week", "is_priority")
LABEL = "energy_per_sqm"
KEY = ("sitename", "day", "utility")


def model_features(flagged: DataFrame) -> DataFrame:
    """Feature rows: the four features and the label as doubles, nulls dropped."""
    return (
        flagged.withColumn("day_of_week", weekday_monday0(F.col("day")))
        .select(
            *KEY,
            *[F.col(f).cast("double").alias(f) for f in FEATURES],
            F.col(LABEL).cast("double").alias(LABEL),
        )
        .dropna(subset=[*FEATURES, LABEL])
    )


def split_score(seed: int) -> Column:
    """A uniform number in [0, 1) from the md5 of (seed, site, UTC day, utility)."""
    key = F.concat_ws("|", F.lit(str(seed)), F.col("sitename"), utc_date(F.col("day")).cast("string"), F.col("utility"))
    return F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("long") / F.lit(float(2**32))


def split_train_test(features: DataFrame, train_fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Deterministic split: about ``train_fraction`` of rows train, the rest test."""
    scored = features.withColumn("_u", split_score(seed))
    train = scored.filter(F.col("_u") < train_fraction).drop("_u")
    test = scored.filter(F.col("_u") >= train_fraction).drop("_u")
    return train, test


@dataclass(frozen=True)
class LinearFit:
    """Coefficients of a fitted linear model, one per feature, and the intercept."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    n_train: int

    def prediction(self) -> Column:
        """The fit as a column expression over the feature columns."""
        expr = F.lit(self.intercept)
        for name, coef in zip(self.features, self.coefficients):
            if coef != 0.0:
                expr = expr + F.lit(coef) * F.col(name)
        return expr


def fit_linear_model(train: DataFrame, features: tuple[str, ...] = FEATURES, label: str = LABEL) -> LinearFit:
    """Least squares with intercept and no penalty (MLlib, normal equations).

    The training rows are persisted (memory, spilling to disk) for the few
    passes the fit makes, then released.
    """
    train = train.select(*features, label).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _fit(train, features, label)
    finally:
        train.unpersist()


def _fit(train: DataFrame, features: tuple[str, ...], label: str) -> LinearFit:
    stats = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(label).alias("label_mean"),
        *[(F.min(f) == F.max(f)).alias(f) for f in features],
    ).first()
    n = int(stats["n"])
    if n == 0:
        return LinearFit(features, tuple(0.0 for _ in features), float("nan"), 0)
    varying = [f for f in features if not stats[f]]
    if not varying:
        return LinearFit(features, tuple(0.0 for _ in features), float(stats["label_mean"]), n)
    assembled = VectorAssembler(inputCols=varying, outputCol="_features").transform(train)
    model = LinearRegression(
        featuresCol="_features", labelCol=label, solver="normal", regParam=0.0, fitIntercept=True
    ).fit(assembled)
    fitted = dict(zip(varying, model.coefficients.toArray().tolist()))
    coefs = tuple(float(fitted.get(f, 0.0)) for f in features)
    return LinearFit(features, coefs, float(model.intercept), n)


# Values whose products are summed; the priority flag is added when the sums are used.
SUMMED = ("square_meters", "n_readings", "day_of_week", LABEL)


def _pairs(names: tuple[str, ...]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(names) for b in names[i:]]


def product_sums(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per group, the sums from which a linear fit follows without the rows: products of every pair of values.

    Sums of several groups add up to those of their rows together, so a later
    fit only needs to sum new rows. Groups include ``sitename``, because a
    site's priority flag can change with every fit.
    """
    values = {"one": F.lit(1.0)} | {name: F.col(name) for name in SUMMED}
    return rows.groupBy(*by).agg(
        *(F.sum(values[a] * values[b]).alias(f"{a}_x_{b}") for a, b in _pairs(tuple(values))),
        *(least(name).alias(f"{kind}_{name}") for name in SUMMED for kind, least in (("min", F.min), ("max", F.max))),
    )


def fit_from_sums(sums: DataFrame, priority: DataFrame) -> tuple[LinearFit, float]:
    """The fit over all rows behind ``sums``, with the sites of ``priority`` flagged, and the mean label.

    Equals ``fit_linear_model`` over those rows. Without any, the fit has
    intercept NaN.
    """
    names = ("one", *SUMMED)
    pairs = [f"{a}_x_{b}" for a, b in _pairs(names)]
    flagged = flag_priority(sums, priority)
    total = flagged.agg(
        *(F.sum(p).alias(p) for p in pairs),
        *(F.sum(F.when(F.col("is_priority") == 1, F.col(p))).alias(f"priority_{p}") for p in pairs if p.startswith("one_x_")),
        *(F.min(f"min_{name}").alias(f"min_{name}") for name in SUMMED),
        *(F.max(f"max_{name}").alias(f"max_{name}") for name in SUMMED),
    ).first()
    n = total["one_x_one"] or 0.0
    if not n:
        return LinearFit(FEATURES, (0.0,) * len(FEATURES), float("nan"), 0), float("nan")

    order = ("one", *FEATURES, LABEL)
    products = np.zeros((len(order), len(order)))
    for a, b in _pairs(names):
        i, j = order.index(a), order.index(b)
        products[i, j] = products[j, i] = total[f"{a}_x_{b}"]
    flag = order.index("is_priority")
    for name in names:
        # The flag is 0 or 1: its products are sums over the flagged sites.
        shared = total[f"priority_one_x_{name}"] or 0.0
        products[flag, order.index(name)] = products[order.index(name), flag] = shared
    products[flag, flag] = products[flag, 0]

    means = products[0] / n
    covariance = products / n - np.outer(means, means)
    varying = [f for f in SUMMED[:-1] if total[f"min_{f}"] < total[f"max_{f}"]]
    if 0 < products[flag, 0] < n:
        varying.append("is_priority")
    at = [order.index(f) for f in varying]
    scale = np.sqrt(covariance[at, at])
    slopes = np.linalg.lstsq(covariance[np.ix_(at, at)] / np.outer(scale, scale), covariance[at, -1] / scale, rcond=None)[0] / scale
    fitted = dict(zip(varying, slopes.tolist()))
    intercept = means[-1] - sum(means[order.index(f)] * slope for f, slope in fitted.items())
    return LinearFit(FEATURES, tuple(fitted.get(f, 0.0) for f in FEATURES), float(intercept), round(n)), float(means[-1])


def predict(fit: LinearFit, rows: DataFrame) -> DataFrame:
    """Adds ``prediction`` (never clipped) and the error columns."""
    return with_errors(rows.withColumn("prediction", fit.prediction()))


def with_errors(pred: DataFrame) -> DataFrame:
    """Adds ``error`` = actual − predicted, ``abs_error`` and ``squared_error``."""
    err = F.col(LABEL) - F.col("prediction")
    return pred.withColumns({"error": err, "abs_error": F.abs(err), "squared_error": err * err})


def prediction_table(pred: DataFrame) -> DataFrame:
    """The stored prediction columns in their published order."""
    return pred.select(
        "sitename", "day", "utility", LABEL, "prediction", *FEATURES, "error", "abs_error", "squared_error"
    )


def model_evaluation(fit: LinearFit, train: DataFrame, test: DataFrame, baseline: DataFrame) -> DataFrame:
    """Held-out RMSE and R² of the model and of the naive baseline, one row.

    ``baseline`` is a one-row frame with column ``baseline`` (the mean daily
    intensity), scored on the same test rows.
    """
    pred = test.withColumn("prediction", fit.prediction()).crossJoin(F.broadcast(baseline))
    err = F.col(LABEL) - F.col("prediction")
    berr = F.col(LABEL) - F.col("baseline")
    agg = pred.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(err * err).alias("mse"),
        F.avg(berr * berr).alias("bmse"),
        F.var_pop(LABEL).alias("var"),
    )
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    return agg.crossJoin(n_train).select(
        "n_train",
        "n_test",
        F.sqrt("mse").alias("rmse"),
        (F.lit(1.0) - safe_div(F.col("mse"), F.col("var"))).alias("r2"),
        F.sqrt("bmse").alias("baseline_rmse"),
        (F.lit(1.0) - safe_div(F.col("bmse"), F.col("var"))).alias("baseline_r2"),
    )


def coefficient_rows(fit: LinearFit) -> list[tuple[str, float, str]]:
    """(feature, coefficient, sign) per feature and for the intercept."""

    def sign(v: float) -> str:
        return "positive" if v > 0 else "negative" if v < 0 else "zero"

    rows = [(f, float(c), sign(c)) for f, c in zip(fit.features, fit.coefficients)]
    rows.append(("intercept", float(fit.intercept), sign(fit.intercept)))
    return rows


def error_by_building(errors: DataFrame) -> DataFrame:
    """Per site: rows, mean actual and predicted, MAE and RMSE; worst RMSE first."""
    return (
        errors.groupBy("sitename")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(LABEL).alias("avg_actual"),
            F.avg("prediction").alias("avg_predicted"),
            F.avg("abs_error").alias("mae"),
            F.sqrt(F.avg("squared_error")).alias("rmse"),
        )
        .orderBy(F.col("rmse").desc(), "sitename")
    )


def error_by_day(errors: DataFrame) -> DataFrame:
    """Per day: mean actual, mean predicted and mean absolute error."""
    return (
        errors.groupBy("day")
        .agg(
            F.avg(LABEL).alias("avg_actual"),
            F.avg("prediction").alias("avg_predicted"),
            F.avg("abs_error").alias("avg_abs_error"),
        )
        .orderBy("day")
    )


def error_histogram(errors: DataFrame, width: float = 10, bucket_col: str = "abs_error_bucket") -> DataFrame:
    """Row count per absolute-error bucket (its lower edge, 64-bit); empty buckets omitted."""
    bucket = (F.floor(F.col("abs_error") / F.lit(width)) * F.lit(width)).cast("long")
    return errors.groupBy(bucket.alias(bucket_col)).agg(F.count(F.lit(1)).alias("count")).orderBy(bucket_col)
