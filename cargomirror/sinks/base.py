"""Sink interfaces for appending batches atomically to replica tables."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargomirror.functions.cleansing import strict_cast

log = logging.getLogger(__name__)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer publishes first. Nothing from this batch was stored, so it is safe to retry."""


class LinesMismatchError(ValueError):
    """Raised when a load would leave a replica with a mix of headers loaded with and without their lines."""


@dataclass(frozen=True)
class Table:
    """A replica table. Tables in the same ``group`` are published together; loads resume from ``cursor``.

    ``headers_only`` marks a header table that is loaded without its line items.
    """

    name: str
    schema: StructType
    group: str
    cursor: str | None = None
    headers_only: bool = False


@dataclass(frozen=True)
class StagedBatch:
    """Unpublished rows read back from staging, with their count and cursor range."""

    rows: DataFrame
    count: int
    lowest: int | None = None
    highest: int | None = None


class Transaction(ABC):
    """An atomic write of one batch to the replica."""

    resume_point: int | None
    """The highest stored cursor when the transaction began, or None for an empty table."""

    @abstractmethod
    def append(self, table: Table, df: DataFrame) -> StagedBatch:
        """Stage ``df`` for ``table``, matching columns by position. An empty DataFrame leaves the table unchanged."""


class Replica(ABC):
    """A set of append-only tables for analytics."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the published rows of ``table``."""

    @abstractmethod
    def highest(self, table: Table) -> int | None:
        """Return the high-water mark (the highest published cursor), or None for an empty table."""

    def lacks_lines(self, header: Table) -> bool:
        """Return whether the stored rows of ``header`` were loaded with ``headers_only``."""
        return False

    @abstractmethod
    def transaction(self, header: Table) -> AbstractContextManager[Transaction]:
        """Open a transaction on the group of ``header`` that commits on exit, or rolls back if the block raises."""


@dataclass(frozen=True)
class BatchOutcome:
    """The result of a batch write: 'committed', 'skipped' (empty batch) or 'rolled_back' with its error."""

    status: str
    rows_written: int = 0
    error: Exception | None = None


class ExistingTable(ABC):
    """A table outside the replica, whose stored schema determines the column names and types of every batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored rows."""

    @abstractmethod
    def append(self, df: DataFrame) -> int:
        """Atomically append ``df`` by column position and return the row count. Raises on failure."""

    def offer(self, df: DataFrame) -> BatchOutcome:
        """Try to append ``df``, logging write failures and returning them in the outcome instead of raising."""
        try:
            rows_written = self.append(df)
        except (PySparkException, Py4JJavaError) as error:
            log.error("batch rolled back: %s", error)
            return BatchOutcome("rolled_back", error=error)
        return BatchOutcome("committed" if rows_written else "skipped", rows_written)


def align_columns_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the columns of ``df`` to match ``schema`` by position."""
    if len(df.schema) != len(schema):
        raise ValueError(
            f"the batch has {len(df.schema)} columns but the table has {len(schema)}"
        )
    fields_to_cast = [
        expected
        for actual, expected in zip(df.schema, schema)
        if actual.dataType != expected.dataType
    ]
    if df.columns != schema.names:
        df = df.toDF(*schema.names)
    if fields_to_cast:
        df = df.withColumns(
            {f.name: strict_cast(f"`{f.name}`", f.dataType) for f in fields_to_cast}
        )
    return df


def batch_metrics(cursor: str | None) -> dict[str, Column]:
    """Return the aggregate expressions for the row count and cursor range of a ``StagedBatch``."""
    cursor_range = {"lowest": F.min(cursor), "highest": F.max(cursor)} if cursor else {}
    return {"count": F.expr("count(*)"), **cursor_range}
