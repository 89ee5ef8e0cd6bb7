"""Dataclasses for declaring document groups and their replica tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from cargomirror.functions.cleansing import (
    MONEY_TYPE,
    blank_to_null,
    placeholder_to_null,
    to_money,
)
from cargomirror.operators.filters import STATUS
from cargomirror.sinks.base import Table
from cargomirror.sources.schemas import CURSOR, KIND, SCHEMAS

CleansingRule = Callable[[str], Column]

# Surrogate key that the replica assigns to documents whose source has no cursor.
GENERATED_ID = "id"

# Default cleansing rule per data type, unless the layout overrides it. Other types are copied unchanged.
RULE_BY_TYPE: dict[type, CleansingRule] = {
    StringType: blank_to_null,
    TimestampNTZType: placeholder_to_null,
    DecimalType: to_money,
}


def names(text: str) -> tuple[str, ...]:
    """Split a whitespace-separated string into column names."""
    return tuple(text.split())


@dataclass(frozen=True)
class TargetTable(Table):
    """A replica table and its per-column cleansing rules."""

    rules: Mapping[str, CleansingRule] = field(default_factory=dict)

    def cleansed(self, column: str) -> Column:
        """Return ``column`` with its cleansing rule applied, if it has one."""
        return self.rules.get(column, F.col)(column)

    def cleanse(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Select and cleanse this table's columns, omitting the generated ID and appending any ``extra_columns``."""
        columns = [name for name in self.schema.names if name != GENERATED_ID]
        cleansed_columns = {name: rule(name) for name, rule in self.rules.items()}
        return df.selectExpr(*columns, *extra_columns).withColumns(cleansed_columns)


@dataclass(frozen=True)
class TableLayout:
    """A replica table's name, column order and overrides of ``RULE_BY_TYPE``."""

    name: str
    columns: tuple[str, ...]
    verbatim: tuple[str, ...] = ()
    rules: Mapping[str, CleansingRule] = field(default_factory=dict)

    def resolve(
        self,
        group_name: str,
        column_types: Mapping[str, DataType],
        cursor: str | None = None,
    ) -> TargetTable:
        """Build the target table, deriving its schema and cleansing rules from the source ``column_types``."""
        default_rules = {
            name: RULE_BY_TYPE.get(type(column_types[name])) for name in self.columns
        }
        rules = {
            name: rule
            for name, rule in default_rules.items()
            if rule and name not in self.verbatim
        }
        rules.update(self.rules)
        fields = [
            StructField(
                name, MONEY_TYPE if rules.get(name) is to_money else column_types[name]
            )
            for name in self.columns
        ]
        return TargetTable(
            self.name, StructType(fields), group_name, cursor, rules=rules
        )


@dataclass(frozen=True)
class LookupSpec:
    """A lookup table that adds ``columns`` to a header. Multiple matches on ``key`` are ranked by those columns, in order."""

    table: str
    key: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class LineSpec:
    """A header's detail rows, which reference it through the ``parent`` join key."""

    table: str
    parent: str
    layout: TableLayout


@dataclass(frozen=True)
class LoadGroup:
    """Documents that are loaded together and resume from one high-water mark.

    Each batch is deduplicated on the ``version_keys`` columns, one at a time, keeping the latest
    version of each document. Rows with a null in the ``required`` column are not loaded.
    ``standard_batch`` is the default batch size for a limited run.
    """

    name: str
    table: str
    layout: TableLayout
    version_keys: tuple[str, ...] = ()
    required: str | None = None
    lookup: LookupSpec | None = None
    lines: LineSpec | None = None
    standard_batch: int = 10
    headers_only: bool = False

    @property
    def kind(self) -> str | None:
        """The group's ``doc_kind``, or None if its source table is not shared with other groups."""
        return self.name if KIND in SCHEMAS[self.table].names else None

    @property
    def has_cursor(self) -> bool:
        """Whether the source table has an increasing cursor column for incremental loads."""
        return CURSOR in SCHEMAS[self.table].names

    @property
    def source_columns(self) -> list[str]:
        """The columns of the header's source table that a load uses."""
        lookup_columns = self.lookup.columns if self.lookup else ()
        used_columns = {KIND, STATUS, *self.layout.columns} - set(lookup_columns)
        return [name for name in SCHEMAS[self.table].names if name in used_columns]

    @cached_property
    def header(self) -> TargetTable:
        """The replica table for header rows."""
        column_types = (
            {GENERATED_ID: LongType()}
            | _get_column_types(self.table)
            | (_get_column_types(self.lookup.table) if self.lookup else {})
        )
        target = self.layout.resolve(
            self.name, column_types, CURSOR if self.has_cursor else GENERATED_ID
        )
        return replace(target, headers_only=self.headers_only)

    @cached_property
    def detail(self) -> TargetTable | None:
        """The replica table for detail lines, or None if the group has no lines."""
        return (
            self.lines.layout.resolve(self.name, _get_column_types(self.lines.table))
            if self.lines
            else None
        )

    @property
    def targets(self) -> tuple[TargetTable, ...]:
        """The group's replica tables, header first."""
        return (self.header, self.detail) if self.detail else (self.header,)

    def without_lines(self) -> LoadGroup:
        """Return a headers-only version of this group. A replica records this setting and rejects loads that differ."""
        return replace(self, lines=None, headers_only=True) if self.lines else self


def _get_column_types(table: str) -> dict[str, DataType]:
    return {column.name: column.dataType for column in SCHEMAS[table]}
