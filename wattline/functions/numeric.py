"""Numeric helpers: tolerant parsing, guarded division and display rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def parse_plain_decimal(text: Column) -> Column:
    """Text read as a plain decimal number after trimming white space.

    Anything else ("n/a", "12,345.6", "1e5", blank) gives null, never an error.
    """
    trimmed = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.cast("double"))


def positive_area(text: Column) -> Column:
    """Floor area from register text; zero, negative or unreadable give null."""
    value = parse_plain_decimal(text)
    return F.when(value > 0, value)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den``, null when the divisor is null or zero."""
    return F.try_divide(num, F.when(den != 0, den))
