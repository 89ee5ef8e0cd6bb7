"""Row filters used by the loads."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The source system soft-deletes a row by setting this column to this value.
STATUS = "status_code"
DELETED = "DEL"


def filter_cursor_range(
    df: DataFrame, cursor: str, after: int | None = None, upto: int | None = None
) -> DataFrame:
    """Keep rows with ``after < cursor <= upto``; a bound of None is not applied.

    The bounds are literals, so the predicates are pushed down to Parquet row groups and database indexes.
    """
    if after is not None:
        df = df.filter(f"{cursor} > {after:d}")
    if upto is not None:
        df = df.filter(f"{cursor} <= {upto:d}")
    return df


def filter_not_deleted(df: DataFrame, status_col: str = STATUS) -> DataFrame:
    """Drop soft-deleted rows. Rows with a null status are also dropped, as their state is unknown."""
    return df.filter(f"rtrim({status_col}) != '{DELETED}'")


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is not null, including empty strings."""
    return df.filter(f"{column} IS NOT NULL")


def filter_not_blank(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where ``column`` is null, empty or only spaces."""
    return df.filter(f"rtrim({column}) != ''")
