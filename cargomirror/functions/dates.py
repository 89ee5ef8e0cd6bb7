"""Date functions for timestamps without a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cargomirror.functions.cleansing import PLACEHOLDER_TIME


def month_of(column: str) -> Column:
    """Truncate to the first day of the month."""
    return F.expr(f"trunc(CAST({column} AS DATE), 'MONTH')")


def known_month(column: str) -> Column:
    """Truncate to the first day of the month, returning null for the placeholder timestamp."""
    return month_of(f"nullif({column}, {PLACEHOLDER_TIME})")


def known_day(column: str) -> Column:
    """Cast to a date, returning null for any time on the placeholder date."""
    return F.expr(f"nullif(CAST({column} AS DATE), CAST({PLACEHOLDER_TIME} AS DATE))")


def timestamp_ntz_literal(value: object) -> Column:
    """Convert a date (at midnight), datetime or ISO string to a time-zone-independent timestamp literal."""
    return F.lit(str(value)).cast("timestamp_ntz")
