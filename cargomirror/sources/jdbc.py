"""JDBC source that reads the operational tables directly from a relational database."""

from __future__ import annotations

import copy
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomirror.database import Database
from cargomirror.frames import union_all
from cargomirror.sources.base import MissingColumnsError, Source, cast_to_declared_types
from cargomirror.sources.schemas import CURSOR, KIND, SCHEMAS

# Reads are partitioned by the table's first column, except for document kinds that do not populate it.
_SPLIT_KEYS = {
    ("cargo_lines", "air_export"): "awb_no",
    ("cargo_lines", "sea_export"): "bl_no",
}

# Maximum batch size for which keys are pushed down into the query.
MAX_PUSHDOWN_BATCH_ROWS = 200

# A column name and a SQL predicate template, with {0} as the column placeholder.
Condition = tuple[str, str]


class DatabaseSource(Source):
    """Reads each table in parallel range partitions, pushing the kind and cursor filters down to the database.

    ``tables`` maps logical table names to physical names where they differ. Its keys are table names, or
    ``"<table>.<kind>"`` if the database stores each document kind in a separate table. Column matching
    ignores case and underscores. A table needs only the columns that the job uses;
    if one of those is missing, the job fails before anything is committed.
    """

    repeatable = False

    def __init__(self, database: Database, tables: Mapping[str, str] | None = None):
        super().__init__(database.spark)
        self.database = database
        self.tables = dict(tables or {})
        self._key_tests: dict[str, list[Condition]] = {}

    def read(self, table, kind=None, after=None, upto=None):
        mapped_kinds = [
            name.partition(".")[2]
            for name in self.tables
            if name.startswith(f"{table}.")
        ]
        if mapped_kinds and kind is None:
            return union_all(
                self.read(table, mapped_kind, after, upto)
                for mapped_kind in mapped_kinds
            )

        bounds = [
            (op, bound)
            for op, bound in ((">", after), ("<=", upto))
            if bound is not None
        ]
        predicates = [
            (CURSOR, f"{{0}} {op} {bound:d}") for op, bound in bounds
        ] + self._key_tests.get(table, [])
        partition_column = _SPLIT_KEYS.get((table, kind), SCHEMAS[table].names[0])
        if kind in mapped_kinds:
            return self._select(
                table, self.tables[f"{table}.{kind}"], predicates, partition_column
            ).withColumn(KIND, F.lit(kind))
        if kind:
            predicates.append((KIND, f"{{0}} = '{kind}'"))
        return self._select(
            table, self.tables.get(table, table), predicates, partition_column
        )

    def narrowed(self, table, key, batch_df, batch_size):
        """Push the keys of a small batch down into the query so that the database can use its index."""
        if batch_size > MAX_PUSHDOWN_BATCH_ROWS:
            return self
        values = {
            row[0].rstrip(" ")
            for row in batch_df.select(key).collect()
            if row[0] is not None
        }
        view = copy.copy(self)
        view._key_tests = self._key_tests | {
            table: [
                (
                    key,
                    " OR ".join(map(_build_like_predicate, sorted(values))) or "1 = 0",
                )
            ]
        }
        return view

    def _select(
        self,
        table: str,
        db_table: str,
        predicates: list[Condition],
        partition_column: str,
    ) -> DataFrame:
        """Return the rows that match all ``predicates``, with the declared column names and types."""
        base_query = f"SELECT * FROM {db_table}"
        db_columns = {
            _normalize_name(name): name
            for name in self.database.schema(base_query).names
        }
        column_map = {
            name: db_columns[_normalize_name(name)]
            for name in SCHEMAS[table].names
            if _normalize_name(name) in db_columns
        }
        if missing := {partition_column, *dict(predicates)} - column_map.keys():
            raise MissingColumnsError(
                f"source table {db_table} lacks the columns {', '.join(sorted(missing))}"
            )

        conditions = " AND ".join(
            f"({template.format(self.database.quote(column_map[name]))})"
            for name, template in predicates
        )
        df = self.database.query(
            f"{base_query} WHERE {conditions}" if predicates else base_query,
            column_map[partition_column],
        )
        return cast_to_declared_types(
            df.selectExpr(
                *[f"`{db_column}` AS {name}" for name, db_column in column_map.items()]
            ),
            table,
        )


def _build_like_predicate(value: str) -> str:
    """Build a predicate that matches ``value`` with any trailing spaces, in any SQL dialect and collation.

    Characters outside a safe allowlist are replaced with wildcards, so the value needs no escaping.
    """
    if not value:
        return "{0} = '' OR {0} LIKE ' %'"
    return "{0} LIKE '" + re.sub(r"[^A-Za-z0-9 /.-]+", "%", value) + "%'"


def _normalize_name(name: str) -> str:
    return name.replace("_", "").lower()
