"""Cleaning and standardising meter readings.

Two views of the same feed are used downstream:

* the *clean* readings (``clean_readings``): every row whose key values are
  present, kept exactly as delivered, feeding the usage trends;
* the *standardised* readings (``standardize_readings``): every row with a
  reading time, null values kept, feeding the enriched table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.time import in_period, utc_date, utc_hour_start
from wattline.schemas import READING_KEY_COLUMNS

# The analysed period: January to April 2025, as a half-open UTC range.
PERIOD_START = "2025-01-01T00:00:00Z"
PERIOD_END = "2025-05-01T00:00:00Z"


def check_key_columns_present(columns: Sequence[str], keys: Sequence[str] = READING_KEY_COLUMNS) -> None:
    """Raise ``ValueError`` naming every key column absent from ``columns``."""
    missing = [k for k in keys if k not in columns]
    if missing:
        raise ValueError(f"missing key column(s): {', '.join(missing)}")


def check_key_columns(df: DataFrame, keys: Sequence[str] = READING_KEY_COLUMNS) -> None:
    """Raise ``ValueError`` naming every key column the frame lacks."""
    check_key_columns_present(df.columns, keys)


def has_key_values(keys: Sequence[str] = READING_KEY_COLUMNS):
    """Predicate: every key value present, and a numeric value is not NaN."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
        if k == "readingvalue":
            cond = cond & ~F.isnan(F.col(k))
    return cond


def clean_readings(df: DataFrame, keys: Sequence[str] = READING_KEY_COLUMNS) -> DataFrame:
    """Rows with every key value present; all columns unchanged.

    Zeros, negatives, repeats and readings outside the period stay.
    """
    check_key_columns(df, keys)
    return df.filter(has_key_values(keys))


def filter_period(df: DataFrame, ts_col: str = "readingtime", start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Rows whose time falls in ``[start, end)``; pushed down to the scan."""
    return df.filter(in_period(F.col(ts_col), start, end))


def trend_readings(raw: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Clean readings of the period with ``utility`` upper-cased (spaces kept).

    ``sitename`` keeps its exact text, so spelling variants stay separate.
    This is the single input of every usage trend.
    """
    clean = filter_period(clean_readings(raw), "readingtime", start, end)
    return clean.withColumn("utility", F.upper("utility"))


def standardize_readings(raw: DataFrame) -> DataFrame:
    """Ids as text, utility upper-cased, and ``ts``, ``date``, ``hour_ts`` added.

    Rows without a reading time are dropped; null and NaN values are kept.
    """
    return (
        raw.filter(F.col("readingtime").isNotNull())
        .withColumns(
            {
                "meterid": F.col("meterid").cast("string"),
                "siteid": F.col("siteid").cast("string"),
                "sitename": F.col("sitename").cast("string"),
                "utility": F.upper("utility"),
                "readingvalue": F.col("readingvalue").cast("double"),
                "ts": F.col("readingtime"),
                "date": utc_date(F.col("readingtime")),
                "hour_ts": utc_hour_start(F.col("readingtime")),
            }
        )
    )


def cleaning_audit(raw: DataFrame, keys: Sequence[str] = READING_KEY_COLUMNS) -> DataFrame:
    """Raw and clean row counts per delivered file and in total, in one pass.

    ``rollup`` gives the per-file rows and a total row (null ``source_file``)
    from a single scan with map-side partial counts.
    """
    check_key_columns(df=raw, keys=keys)
    missing = {
        f"missing_{k}": F.count_if(F.col(k).isNull() | (F.isnan(k) if k == "readingvalue" else F.lit(False)))
        for k in ("readingtime", "readingvalue", "sitename", "utility")
    }
    return (
        raw.rollup("source_file")
        .agg(
            F.count(F.lit(1)).alias("n_raw"),
            F.count_if(has_key_values(keys)).alias("n_clean"),
            *[expr.alias(name) for name, expr in missing.items()],
        )
        .select(
            "source_file",
            "n_raw",
            "n_clean",
            "missing_readingtime",
            "missing_readingvalue",
            "missing_sitename",
            "missing_utility",
        )
    )


def delivery_audit(raw: DataFrame) -> DataFrame:
    """Per delivered file and in total: repeated, resent and late readings.

    * ``exact_repeats``: extra copies of a row identical to another row of the
      same file;
    * ``resent_same`` / ``resent_corrected``: rows whose meter and time were
      already delivered by an earlier file (by file name), with a value that
      file delivered / with a different value;
    * ``late_rows``: rows whose calendar month is before the month in the
      file's name.

    Rows are shuffled once, by meter and time; the windows below only sort
    within that partitioning. The totals come from one ``rollup`` over per-row
    flags.
    """
    key = ["meterid", "readingtime"]
    rows = raw.repartition(*key).withColumns(
        {
            "_copy": F.row_number().over(Window.partitionBy(*key, *(c for c in raw.columns if c not in key)).orderBy(F.lit(1))),
            "_first_file": F.min("source_file").over(Window.partitionBy(*key)),
            "_first_same": F.min("source_file").over(Window.partitionBy(*key, "readingvalue")),
        }
    )
    timed = F.col("meterid").isNotNull() & F.col("readingtime").isNotNull()
    resent = F.coalesce(timed & (F.col("source_file") > F.col("_first_file")), F.lit(False))
    same_value = F.col("source_file") > F.col("_first_same")

    def month_in_name(group: int):
        return F.regexp_extract(F.col("source_file"), r"(\d{4})-(\d{2})", group).try_cast("int")

    file_month = month_in_name(1) * 12 + month_in_name(2)
    return rows.rollup("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_copy") > 1).alias("exact_repeats"),
        F.count_if(resent & same_value).alias("resent_same"),
        F.count_if(resent & ~same_value).alias("resent_corrected"),
        F.count_if(F.coalesce(F.col("year") * 12 + F.col("month") < file_month, F.lit(False))).alias("late_rows"),
    )
