"""Report amounts that match the replica's stored values but use wider types to avoid overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def in_cents(column: str) -> Column:
    """Round an amount to two decimal places (half away from zero), treating null as 0."""
    return F.expr(f"round(coalesce({column}, 0), 2)")


def as_total(column: str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, treating null as 0."""
    return F.expr(f"CAST(coalesce({column}, 0) AS {TOTAL_TYPE})")


def total(column: str, where: str | None = None) -> Column:
    """Sum amounts after rounding each to cents. Return 0 if no row matches ``where``."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return as_total(f"sum(round({column}, 2)){filter_clause}")


def safe_divide(numerator: str, denominator: str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return F.expr(
        f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
    )
