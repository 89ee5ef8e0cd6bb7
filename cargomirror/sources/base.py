"""The storage-independent interface that all jobs use to read the operational tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.functions.cleansing import strict_cast
from cargomirror.functions.dates import timestamp_ntz_literal
from cargomirror.operators.filters import filter_cursor_range
from cargomirror.scratch import checkpoint_reliably
from cargomirror.sources.schemas import CURSOR, KIND, SCHEMAS, get_arrival_time_column


class MissingColumnsError(ValueError):
    """Raised when a source table is missing declared columns, which would otherwise be loaded as nulls."""


@dataclass(frozen=True)
class Arrivals:
    """A streaming DataFrame (``rows``) with a ``verify`` hook that runs before each batch and raises to reject it."""

    rows: DataFrame
    verify: Callable[[], object] = lambda: None

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Arrivals:
        """Return a copy of this stream with ``func`` applied to its DataFrame."""
        return replace(self, rows=func(self.rows))


class Source(ABC):
    """Base class for reading the operational tables with their declared names and schemas."""

    repeatable = True
    """Whether a DataFrame from ``read`` returns the same rows each time it is evaluated."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def read(
        self,
        table: str,
        kind: str | None = None,
        after: int | None = None,
        upto: int | None = None,
    ) -> DataFrame:
        """Read ``table``, optionally filtered by document kind and by ``after < trx_no <= upto``."""

    def pinned(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` from this source safe for plans that need consistent results across multiple scans.

        File reads are already repeatable. Rows from a live database are fetched once and checkpointed.
        """
        return rows if self.repeatable else checkpoint_reliably(rows)

    def narrowed(
        self, table: str, key: str, batch_df: DataFrame, batch_size: int
    ) -> Source:
        """Return a view that may filter out rows of ``table`` whose string ``key`` has no match in ``batch_df``."""
        return self

    def posted(self, since: date | None = None, before: date | None = None) -> Source:
        """Return a view filtered by arrival time. Tables without an arrival time column are not filtered.

        Rows with a null timestamp are treated as the most recent, so they are included only if ``before`` is None.
        """
        return _TimeRangeSource(self, since, before)

    def replacing(self, table: str, rows: DataFrame) -> Source:
        """Return a view that overrides ``table`` with ``rows``, such as a streaming micro-batch."""
        return _TableOverrideSource(self, table, rows)


def apply_read_filters(
    rows: DataFrame, kind: str | None, after: int | None = None, upto: int | None = None
) -> DataFrame:
    """Apply the document kind and cursor range filters of ``Source.read``."""
    return filter_cursor_range(
        rows.filter(f"{KIND} = '{kind}'") if kind else rows, CURSOR, after, upto
    )


def require_columns(table: str, actual_columns: Collection[str]) -> None:
    """Raise ``MissingColumnsError`` unless ``actual_columns`` includes all declared columns of ``table``."""
    missing = [name for name in SCHEMAS[table].names if name not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"source table {table} lacks the columns {', '.join(missing)}"
        )


def cast_to_declared_types(rows: DataFrame, table: str) -> DataFrame:
    """Cast the columns of ``rows`` whose types differ from the declared schema."""
    actual_types = {field.name: field.dataType for field in rows.schema}
    mismatched = [
        field
        for field in SCHEMAS[table]
        if actual_types.get(field.name, field.dataType) != field.dataType
    ]
    return rows.withColumns(
        {field.name: strict_cast(field.name, field.dataType) for field in mismatched}
    )


class _TimeRangeSource(Source):
    def __init__(self, source: Source, since: date | None, before: date | None):
        super().__init__(source.spark)
        self.repeatable = source.repeatable
        self._whole = source
        self._since = since
        self._before = before

    def read(self, table, kind=None, after=None, upto=None):
        df = self._whole.read(table, kind, after, upto)
        time_column = get_arrival_time_column(table)
        if time_column and self._since is not None:
            df = df.filter(
                (F.col(time_column) >= timestamp_ntz_literal(self._since))
                | F.isnull(time_column)
            )
        if time_column and self._before is not None:
            df = df.filter(F.col(time_column) < timestamp_ntz_literal(self._before))
        return df

    def narrowed(self, table, key, batch_df, batch_size):
        return self._whole.narrowed(table, key, batch_df, batch_size).posted(
            self._since, self._before
        )


class _TableOverrideSource(Source):
    def __init__(self, rest: Source, table: str, rows: DataFrame):
        super().__init__(rest.spark)
        self.repeatable = rest.repeatable
        self._rest = rest
        self._table = table
        self._rows = rows

    def read(self, table, kind=None, after=None, upto=None):
        if table == self._table:
            return apply_read_filters(self._rows, kind, after, upto)
        return self._rest.read(table, kind, after, upto)

    def narrowed(self, table, key, batch_df, batch_size):
        return self._rest.narrowed(table, key, batch_df, batch_size).replacing(
            self._table, self._rows
        )
