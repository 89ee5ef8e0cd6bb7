"""Normalisation of document numbers and names for use as join keys.

The operational database ignores trailing spaces when comparing strings, so lookups do too.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def trimmed_or_null(column: str) -> Column:
    """Trim trailing spaces, returning null if the result is empty."""
    return F.expr(f"nullif(rtrim({column}), '')")


def folded(column: str) -> Column:
    """Trim trailing spaces and uppercase ASCII letters."""
    return F.expr(
        f"translate(rtrim({column}), '{ascii_lowercase}', '{ascii_uppercase}')"
    )


def real_number_or_null(column: str) -> Column:
    """Right-trim a document number, returning null for placeholders with no ASCII letter or digit."""
    return F.expr(f"IF({column} RLIKE '[A-Za-z0-9]', rtrim({column}), NULL)")
