"""UTC calendar fields that do not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr, trunc

MICROS_PER_DAY = 86_400_000_000


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros({timestamp})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}"
    return expr(f"date_from_unix_date(int({days}))")


def utc_month(timestamp: str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(timestamp), "month")


def month_label(month: str) -> Column:
    """Format a date column as year and month, e.g. '2023-04'."""
    return date_format(month, "yyyy-MM")
