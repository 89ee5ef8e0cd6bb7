"""Cleansing rules that normalise the operational system's representations of missing values.

None of them depends on the session's time zone or ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

# Sentinel value that the operational database stores for a missing date.
PLACEHOLDER_TIME = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"

# The type of every amount and measure in the replica.
MONEY_TYPE = DecimalType(13, 2)


def blank_to_null(column: str) -> Column:
    """Replace empty or space-only strings with null. Other strings are returned untrimmed."""
    return F.expr(f"IF(rtrim({column}) = '', NULL, {column})")


def placeholder_to_null(column: str) -> Column:
    """Replace the exact placeholder timestamp with null. Other times on that date are preserved."""
    return F.expr(f"IF({column} = {PLACEHOLDER_TIME}, NULL, {column})")


def null_to_blank(column: str) -> Column:
    """Replace null with an empty string."""
    return F.expr(f"coalesce({column}, '')")


def null_to_placeholder(column: str) -> Column:
    """Replace null with the placeholder timestamp."""
    return F.expr(f"coalesce({column}, {PLACEHOLDER_TIME})")


def null_to_zero(column: str) -> Column:
    """Replace null with zero."""
    return F.expr(f"coalesce({column}, 0)")


def strict_cast(column: str, target_type: DataType) -> Column:
    """Cast to ``target_type``, failing the job with the offending value if it does not fit."""
    type_name = target_type.simpleString()
    error_expr = f"raise_error(concat('value ', CAST({column} AS STRING), ' does not fit {type_name}'))"
    return F.expr(
        f"IF({column} IS NULL, NULL, coalesce(try_cast({column} AS {type_name}), {error_expr}))"
    )


def to_money(column: str) -> Column:
    """Cast to ``MONEY_TYPE``, treating null as 0, rounding half away from zero and failing on overflow."""
    return strict_cast(f"coalesce({column}, 0)", MONEY_TYPE)
