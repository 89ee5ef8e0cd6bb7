"""Read several groups into one DataFrame, to avoid scanning a table once per document kind."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargomirror.frames import union_all
from cargomirror.plans.documents import read_headers
from cargomirror.plans.spec import LoadGroup
from cargomirror.sources import Source
from cargomirror.sources.schemas import KIND

LOAD_GROUP = "load_group"

ColumnFactory = Callable[[LoadGroup], Column]


def read_group_headers(
    source: Source,
    groups: Sequence[LoadGroup],
    *shared_columns: str,
    **column_factories: ColumnFactory,
) -> DataFrame:
    """Read the headers of several groups into one DataFrame, scanning each source table once.

    The result has ``load_group``, the ``shared_columns``, and one column per keyword argument,
    whose factory returns that column's expression for a given group.
    """
    dfs = []
    for table in dict.fromkeys(group.table for group in groups):
        table_groups = [group for group in groups if group.table == table]
        headers_df = (
            read_headers(source, table_groups[0])
            if len(table_groups) == 1
            else source.read(table)
        )
        dfs.append(
            _label_with_load_group(
                headers_df, table_groups, shared_columns, column_factories
            )
        )
    return union_all(dfs)


def read_group_lines(
    source: Source, groups: Sequence[LoadGroup], **column_factories: ColumnFactory
) -> DataFrame:
    """Read the detail lines of several groups into one DataFrame, like ``read_group_headers``."""
    dfs = []
    for table in dict.fromkeys(group.lines.table for group in groups):
        table_groups = [group for group in groups if group.lines.table == table]
        lines_df = source.read(
            table, table_groups[0].kind if len(table_groups) == 1 else None
        )
        dfs.append(_label_with_load_group(lines_df, table_groups, (), column_factories))
    return union_all(dfs)


def _label_with_load_group(
    df: DataFrame,
    groups: Sequence[LoadGroup],
    shared_columns: Sequence[str],
    column_factories: Mapping[str, ColumnFactory],
) -> DataFrame:
    if len(groups) == 1:
        columns = {LOAD_GROUP: F.lit(groups[0].name)} | {
            name: factory(groups[0]) for name, factory in column_factories.items()
        }
    else:
        df = filter_by_doc_kind(df, groups)
        columns = {LOAD_GROUP: F.expr(KIND)} | {
            name: case_when(KIND, {group.kind: factory(group) for group in groups})
            for name, factory in column_factories.items()
        }
    return df.withColumns(columns).selectExpr(
        LOAD_GROUP, *shared_columns, *column_factories
    )


def filter_by_doc_kind(df: DataFrame, groups: Sequence[LoadGroup]) -> DataFrame:
    """Filter a shared source table to rows whose document kind matches any of ``groups``."""
    return df.filter(f"{KIND} IN ({', '.join(repr(group.kind) for group in groups)})")


def case_when(selector_col: str, cases: Mapping[str, Column]) -> Column:
    """Return the expression in ``cases`` keyed by the value of ``selector_col``, or null if none matches."""
    return F.coalesce(
        *[
            F.when(F.expr(f"{selector_col} = '{value}'"), column)
            for value, column in cases.items()
        ]
    )
