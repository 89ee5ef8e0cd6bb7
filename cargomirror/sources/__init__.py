"""Readers for the operational tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cargomirror.database import Database
from cargomirror.sources.base import Arrivals, MissingColumnsError, Source
from cargomirror.sources.files import CatalogSource, ParquetSource
from cargomirror.sources.jdbc import DatabaseSource

__all__ = [
    "Arrivals",
    "CatalogSource",
    "DatabaseSource",
    "MissingColumnsError",
    "ParquetSource",
    "Source",
    "open_source",
]


def open_source(spark: SparkSession, location: Source | str) -> Source:
    """Return a source for a Parquet directory, a ``jdbc:`` URL or ``catalog:<namespace>``."""
    if isinstance(location, Source):
        return location
    location = str(location)
    if location.startswith("jdbc:"):
        return DatabaseSource(Database(spark, location))
    if location.startswith("catalog:"):
        return CatalogSource(spark, location.removeprefix("catalog:"))
    return ParquetSource(spark, location)
