"""Access to a relational database through Spark's JDBC connector."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType, TimestampNTZType, TimestampType

_CONNECTOR_OPTIONS = {
    # Rows per round trip; most databases default to far fewer.
    "fetchsize": "10000",
    "batchsize": "10000",
    # Only filters in the query text run in the database. Pushed-down predicates would use its collation.
    "pushDownPredicate": "false",
}


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection options, such as ``user`` and ``password``.

    Each read or write opens at most ``connections`` concurrent connections. Reads are also limited to
    one connection per ``rows_per_connection`` rows. Connection failures raise the database's own error.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_connection: int = 10_000

    def schema(self, sql: str) -> StructType:
        """Return the schema of a query without running it."""
        return self._scan(sql).schema

    def query(self, sql: str, split_on: str | None = None) -> DataFrame:
        """Run ``sql`` in the database and return the result as a DataFrame.

        If ``split_on`` names a numeric or string column of the result, the read is range-partitioned
        on it. Timestamps are fetched as strings, because the connector otherwise shifts them by the
        JVM's time zone.
        """
        schema = self.schema(sql)
        timestamp_cols = [
            c.name
            for c in schema
            if isinstance(c.dataType, TimestampType | TimestampNTZType)
        ]
        predicates = self._ranges(sql, split_on) if split_on else None
        df = self._scan(
            sql,
            predicates,
            customSchema=", ".join(f"`{name}` STRING" for name in timestamp_cols),
        )
        return df.withColumns(
            {
                name: F.expr(f"CAST(`{name}` AS TIMESTAMP_NTZ)")
                for name in timestamp_cols
            }
        )

    def create_table(
        self, name: str, df: DataFrame, column_types: str | None = None
    ) -> None:
        """Write ``df`` to a new table. Each task commits independently, so this is not atomic."""
        writer = self._writer(df)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, name, properties={**_CONNECTOR_OPTIONS, **self.options})

    def create_table_like(self, name: str, template: str) -> None:
        """Create an empty table with the column names and native database types of the table ``template``."""
        statement = self.empty_copy_sql(name, template)
        with self.statements() as transaction:
            transaction.execute(statement)

    def empty_copy_sql(self, name: str, template: str) -> str:
        """Build the DDL for ``create_table_like`` in this database's dialect."""
        if self._product in ("sqlserver", "jtds"):
            return f"SELECT * INTO {name} FROM {template} WHERE 1 = 0"
        if self._product in ("db2", "teradata"):
            return f"CREATE TABLE {name} AS (SELECT * FROM {template}) WITH NO DATA"
        if self._product == "derby":
            # Spark can only write null strings to Derby as CLOBs, which store any string unchanged.
            types = {
                self.quote(column.name): column.dataType
                for column in self.schema(f"SELECT * FROM {template}")
            }
            columns = [
                f"CAST({c} AS CLOB) AS {c}" if isinstance(t, StringType) else c
                for c, t in types.items()
            ]
            return f"CREATE TABLE {name} AS SELECT {', '.join(columns)} FROM {template} WITH NO DATA"
        return f"CREATE TABLE {name} AS SELECT * FROM {template} WHERE 1 = 0"

    def insert(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a table by column name. Each task commits independently, so this is not atomic."""
        self._writer(df).jdbc(
            self.url, name, "append", {**_CONNECTOR_OPTIONS, **self.options}
        )

    def quote(self, column: str) -> str:
        """Quote a column name as an identifier in this database's dialect."""
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    @contextmanager
    def statements(self, serializable: bool = False) -> Iterator[StatementExecutor]:
        """Open a transaction that commits when the block exits and rolls back if it raises."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            if serializable:
                connection.setTransactionIsolation(
                    java.sql.Connection.TRANSACTION_SERIALIZABLE
                )
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as statement:
                    yield StatementExecutor(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @property
    def _product(self) -> str:
        return self.url.split(":")[1].lower()

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        jvm_zone = self.spark._jvm.java.time.ZoneId.systemDefault().getId()
        # The connector writes instants in the JVM's time zone, so this preserves the wall-clock time.
        local_timestamps = {
            column.name: F.expr(
                f"CAST(concat(CAST(`{column.name}` AS STRING), ' {jvm_zone}') AS TIMESTAMP_LTZ)"
            )
            for column in df.schema
            if isinstance(column.dataType, TimestampNTZType)
        }
        return df.withColumns(local_timestamps).write.option(
            "numPartitions", self.connections
        )

    def _scan(
        self, sql: str, predicates: list[str] | None = None, **options: str
    ) -> DataFrame:
        properties = {**_CONNECTOR_OPTIONS, **self.options, **options}
        return self.spark.read.jdbc(
            self.url, f"({sql}) q", predicates=predicates, properties=properties
        )

    def _ranges(self, sql: str, column: str) -> list[str] | None:
        """Build the JDBC partition predicates, or return None if one connection is enough.

        Each predicate excludes all earlier ones, so a row matches exactly one under any collation,
        even if the table changes while the boundaries are being queried.
        """
        quoted = self.quote(column)
        predicates, lower_bounds = [], []
        for boundary in dict.fromkeys(self._cuts(sql, quoted)):
            predicates.append(" AND ".join([*lower_bounds, f"{quoted} < {boundary}"]))
            lower_bounds.append(f"{quoted} >= {boundary}")
        return (
            [*predicates, f"({' AND '.join(lower_bounds)}) OR {quoted} IS NULL"]
            if predicates
            else None
        )

    def _cuts(self, sql: str, column: str) -> list[str]:
        """Return partition boundaries as SQL literals, using quantiles so that outlier keys cannot cause skew."""
        from_non_null = f"FROM ({sql}) q WHERE {column} IS NOT NULL"
        uses_limit = self._product in ("mysql", "mariadb", "sqlite")
        offset_template = (
            "LIMIT 1 OFFSET {}"
            if uses_limit
            else "OFFSET {} ROWS FETCH NEXT 1 ROWS ONLY"
        )
        with self.statements() as transaction:
            row_count = int(transaction.value(f"SELECT COUNT(*) {from_non_null}"))
            num_partitions = min(
                self.connections, row_count // self.rows_per_connection
            )
            clauses = [
                offset_template.format(row_count * i // num_partitions)
                for i in range(1, num_partitions)
            ]
            bounds = [
                transaction.value(
                    f"SELECT {column} {from_non_null} ORDER BY 1 {clause}"
                )
                for clause in clauses
            ]
        return [_sql_literal(bound) for bound in bounds if bound is not None]


class StatementExecutor:
    """Executes SQL directly over JDBC, without moving rows through Spark."""

    def __init__(self, statement):
        self._statement = statement

    def execute(self, sql: str) -> int:
        """Run a statement and return the number of affected rows."""
        return self._statement.executeLargeUpdate(sql)

    def row(self, sql: str) -> list | None:
        """Return the first row of a query, or None if the result is empty."""
        with closing(self._statement.executeQuery(sql)) as result:
            column_count = result.getMetaData().getColumnCount()
            return (
                [result.getObject(i + 1) for i in range(column_count)]
                if result.next()
                else None
            )

    def value(self, sql: str):
        """Return the first value of a query's first row, or None if the result is empty."""
        return (self.row(sql) or [None])[0]


def _sql_literal(value: object) -> str:
    return (
        "'" + value.replace("'", "''") + "'" if isinstance(value, str) else str(value)
    )
