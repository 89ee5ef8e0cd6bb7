"""Sinks that publish each batch atomically."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cargomirror.database import Database
from cargomirror.sinks.base import (
    ConcurrentWriteError,
    LinesMismatchError,
    Replica,
    Table,
)
from cargomirror.sinks.jdbc import DatabaseReplica, DatabaseTable
from cargomirror.sinks.keyed import KeyedTable
from cargomirror.sinks.parquet import ParquetReplica, ParquetTable

__all__ = [
    "ConcurrentWriteError",
    "DatabaseReplica",
    "DatabaseTable",
    "KeyedTable",
    "LinesMismatchError",
    "ParquetReplica",
    "ParquetTable",
    "Replica",
    "Table",
    "open_replica",
]


def open_replica(spark: SparkSession, location: Replica | str | None = None) -> Replica:
    """Open the replica at a folder path or ``jdbc:`` URL. Defaults to a new replica in the scratch folder."""
    if isinstance(location, Replica):
        return location
    if str(location).startswith("jdbc:"):
        return DatabaseReplica(Database(spark, location))
    return ParquetReplica(spark, location)
