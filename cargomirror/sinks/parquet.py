"""Parquet sinks for the replica and for standalone tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargomirror.frames import create_empty_df
from cargomirror.scratch import new_scratch_path
from cargomirror.sinks.base import (
    ExistingTable,
    LinesMismatchError,
    Replica,
    StagedBatch,
    Table,
    Transaction,
    align_columns_by_position,
)
from cargomirror.sinks.commits import COMMIT_NO, Commit, CommitFolder
from cargomirror.storage import Location


class ParquetReplica(Replica):
    """Stores each table at ``<root>/<group>/commit_no=*/<table>``. ``root`` defaults to a shared scratch path."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.root = Location(
            spark, new_scratch_path(spark, "replica") if root is None else root
        )

    def read(self, table: Table) -> DataFrame:
        return self.history(table).drop(COMMIT_NO)

    def history(self, table: Table) -> DataFrame:
        """Return all committed rows, each with the ``commit_no`` that added it."""
        return self._folder(table).read(table.name, table.schema)

    def commits(self, table: Table) -> list[int]:
        """Return the commit numbers for ``table`` in ascending order. Failed runs may leave gaps."""
        return self._folder(table).numbers(table.name)

    def last_commit(self, table: Table) -> int:
        """Return the latest commit number of the table's group, or 0 if there are no commits."""
        return self._folder(table).last()

    def highest(self, table: Table) -> int | None:
        """Return the high-water mark, using the latest commit's tag to avoid a table scan."""
        return self._mark(table, self.last_commit(table))

    def lacks_lines(self, header: Table) -> bool:
        return (
            self._folder(header).tags_of(self.last_commit(header)).get("headers_only")
            == "True"
        )

    @contextmanager
    def transaction(self, header: Table) -> Iterator[Transaction]:
        with self._folder(header).next_commit() as commit:
            if commit.previous and self.lacks_lines(header) != header.headers_only:
                stored_mode = "with" if header.headers_only else "without"
                raise LinesMismatchError(
                    f"{header.name} is stored {stored_mode} lines; keep to that or start anew"
                )
            transaction = _ParquetTransaction(
                commit, self._mark(header, commit.previous)
            )
            yield transaction
            if commit.has_tables:
                commit.tag(mark=transaction.mark, headers_only=header.headers_only)

    def _mark(self, table: Table, commit_no: int) -> int | None:
        if not commit_no:
            return None
        high_water_mark = self._folder(table).tags_of(commit_no).get("mark")
        # Fall back to scanning the table, in case it was copied without its hidden metadata files.
        return (
            int(high_water_mark)
            if high_water_mark
            else self.read(table).agg(F.max(table.cursor)).first()[0]
        )

    def _folder(self, table: Table) -> CommitFolder:
        return CommitFolder(self.root / table.group)


class _ParquetTransaction(Transaction):
    def __init__(self, commit: Commit, resume_point: int | None):
        self._commit = commit
        self.resume_point = self.mark = resume_point

    def append(self, table: Table, df: DataFrame) -> StagedBatch:
        staged = self._commit.write(
            table.name, align_columns_by_position(df, table.schema), table.cursor
        )
        if staged.highest is not None and (
            self.mark is None or staged.highest > self.mark
        ):
            self.mark = staged.highest
        return staged


class ParquetTable(ExistingTable):
    """A standalone Parquet table stored at ``<path>/commit_no=*/rows``."""

    _ROWS = "rows"

    def __init__(self, spark: SparkSession, path: str):
        self._folder = CommitFolder(Location(spark, path))
        commit_numbers = self._folder.numbers(self._ROWS)
        if not commit_numbers:
            raise FileNotFoundError(f"there is no table at {path}")
        self.schema = spark.read.parquet(
            self._folder.table_in(commit_numbers[0], self._ROWS).pattern
        ).schema

    @classmethod
    def create(cls, spark: SparkSession, path: str, schema_ddl: str) -> ParquetTable:
        """Create an empty table from a DDL schema string such as ``"id BIGINT, name STRING"``."""
        with CommitFolder(Location(spark, path)).next_commit() as commit:
            if commit.previous:
                raise FileExistsError(f"there already is a table at {path}")
            commit.write(
                cls._ROWS,
                create_empty_df(spark, StructType.fromDDL(schema_ddl)),
                keep_empty=True,
            )
        return cls(spark, path)

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later appends do not affect the returned DataFrame."""
        return self._folder.read(self._ROWS, self.schema).drop(COMMIT_NO)

    def append(self, df: DataFrame) -> int:
        with self._folder.next_commit() as commit:
            return commit.write(
                self._ROWS, align_columns_by_position(df, self.schema)
            ).count
