"""UTC calendar buckets computed from epoch microseconds.

``date_trunc``, ``to_date`` and ``hour`` follow the session time zone. The
reports are defined on UTC calendar days, so these helpers do the arithmetic
on the instant itself and give the same answer under any session setting.
All of them are plain Catalyst expressions and stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to the start of its UTC hour."""
    us = _micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_day_start(ts: Column) -> Column:
    """The instant truncated to midnight UTC of its day, as a timestamp."""
    us = _micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_DAY)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of the instant."""
    us = _micros(ts)
    days = ((us - F.pmod(us, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def date_start(d: Column) -> Column:
    """Midnight UTC of a calendar date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY))


def utc_month_start(ts: Column) -> Column:
    """The first instant of the instant's UTC calendar month."""
    return date_start(F.trunc(utc_date(ts), "month"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of the UTC day, 0 to 23."""
    return (F.pmod(_micros(ts), F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int")


def weekday_monday0(ts: Column) -> Column:
    """Day of week of the UTC date: Monday 0 to Sunday 6."""
    return F.weekday(utc_date(ts))


def in_period(ts: Column, start: str, end: str) -> Column:
    """Half-open range ``start <= ts < end`` on UTC instants.

    Both bounds are literal timestamps with an explicit offset, so Parquet
    min/max statistics can prune row groups.
    """
    return (ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp"))
