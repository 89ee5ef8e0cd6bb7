"""JDBC sink that writes the replica to existing tables in a relational database.

Spark commits JDBC writes per task. To make a load atomic, executors write to staging tables in parallel, and
a single transaction then copies headers and lines to the target tables. Staging tables use the target's column
types, because Spark's default type mappings round timestamps on some databases and reject early dates on others.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame

from cargomirror.database import Database, StatementExecutor
from cargomirror.scratch import checkpoint_reliably
from cargomirror.sinks.base import (
    ConcurrentWriteError,
    ExistingTable,
    LinesMismatchError,
    Replica,
    StagedBatch,
    Table,
    Transaction,
    batch_metrics,
    align_columns_by_position,
)

log = logging.getLogger(__name__)

STAGING_ATTEMPTS = 3


class DatabaseReplica(Replica):
    """JDBC replica that maps columns by position, so database column names need not match the schema.

    ``tables`` maps logical table names to physical names where they differ.
    """

    def __init__(self, database: Database, tables: Mapping[str, str] | None = None):
        self.database = database
        self.tables = dict(tables or {})

    def read(self, table: Table) -> DataFrame:
        first_column = self.stored_columns(table)[0]
        df = self.database.query(
            f"SELECT * FROM {self.stored_name(table)}", split_on=first_column
        )
        return align_columns_by_position(df, table.schema)

    def highest(self, table: Table) -> int | None:
        sql = self._highest_sql(table)
        with self.database.statements() as statements:
            return _query_int(statements, sql)

    @contextmanager
    def transaction(self, header: Table) -> Iterator[Transaction]:
        if header.headers_only:
            raise LinesMismatchError(
                f"a database cannot record that {header.name} lacks its lines; load it with them"
            )
        with ExitStack() as cleanup:
            transaction = _DatabaseTransaction(self, self.highest(header), cleanup)
            yield transaction
            if not transaction.moves:
                return
            max_cursor_sql = self._highest_sql(header)
            with self.database.statements(serializable=True) as statements:
                if _query_int(statements, max_cursor_sql) != transaction.resume_point:
                    raise ConcurrentWriteError(
                        f"another writer has appended to {self.stored_name(header)}"
                    )
                for staging, target in transaction.moves:
                    statements.execute(f"INSERT INTO {target} SELECT * FROM {staging}")

    def stored_name(self, table: Table) -> str:
        """Return the physical name of ``table`` in the database."""
        return self.tables.get(table.name, table.name)

    def stored_columns(self, table: Table) -> list[str]:
        """Return the physical column names. Raise if the table is missing or has the wrong column count."""
        name = self.stored_name(table)
        columns = self.database.schema(f"SELECT * FROM {name}").names
        if len(columns) != len(table.schema):
            raise ValueError(
                f"{name} has {len(columns)} columns instead of {len(table.schema)}"
            )
        return columns

    def _highest_sql(self, table: Table) -> str | None:
        if table.cursor is None:
            return None
        cursor_column = self.stored_columns(table)[
            table.schema.names.index(table.cursor)
        ]
        return f"SELECT MAX({self.database.quote(cursor_column)}) FROM {self.stored_name(table)}"


class DatabaseTable(ExistingTable):
    """A standalone database table. Reads are partitioned by the ``split_on`` column, if given."""

    def __init__(self, database: Database, name: str, split_on: str | None = None):
        self._database = database
        self._split_on = split_on
        self._table = Table(
            name, database.query(f"SELECT * FROM {name}").schema, group=name
        )

    def read(self) -> DataFrame:
        return self._database.query(f"SELECT * FROM {self._table.name}", self._split_on)

    def append(self, df: DataFrame) -> int:
        with DatabaseReplica(self._database).transaction(self._table) as transaction:
            return transaction.append(self._table, df).count


class _DatabaseTransaction(Transaction):
    def __init__(
        self, replica: DatabaseReplica, resume_point: int | None, cleanup: ExitStack
    ):
        self.resume_point = resume_point
        self.moves: list[tuple[str, str]] = []
        self._replica = replica
        self._database = replica.database
        self._cleanup = cleanup

    def append(self, table: Table, df: DataFrame) -> StagedBatch:
        target = self._replica.stored_name(table)
        columns = self._replica.stored_columns(table)
        df = checkpoint_reliably(align_columns_by_position(df, table.schema))
        metrics = [
            metric.alias(name) for name, metric in batch_metrics(table.cursor).items()
        ]
        staged = StagedBatch(df, **df.agg(*metrics).first().asDict())
        if staged.count:
            self.moves.append((self._stage(staged, target, columns), target))
        return staged

    def _stage(self, staged: StagedBatch, target: str, columns: list[str]) -> str:
        """Write the batch to a new staging table, validate the row count and return the table name.

        If an executor is lost right after committing, the task retry writes duplicate rows.
        The row count check detects this, and the batch is written to a fresh staging table.
        """
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"staging_{uuid.uuid4().hex[:20]}"
            self._cleanup.callback(self._drop, staging_table)
            self._database.create_table_like(staging_table, target)
            self._database.insert(staging_table, staged.rows.toDF(*columns))
            with self._database.statements() as statements:
                actual_count = _query_int(
                    statements, f"SELECT COUNT(*) FROM {staging_table}"
                )
            if actual_count == staged.count:
                return staging_table
            log.warning(
                "%s holds %d rows instead of %d; staging again",
                staging_table,
                actual_count,
                staged.count,
            )
        raise RuntimeError(
            f"could not stage {staged.count} rows exactly in {STAGING_ATTEMPTS} attempts"
        )

    def _drop(self, name: str) -> None:
        try:
            with self._database.statements() as statements:
                statements.execute(f"DROP TABLE {name}")
        except Py4JJavaError as error:
            log.warning(
                "staging table %s was not dropped: %s", name, error.java_exception
            )


def _query_int(statements: StatementExecutor, sql: str | None) -> int | None:
    value = statements.value(sql) if sql else None
    return None if value is None else int(value)
