"""Read document headers, deduplicate them and join their lookup tables.

Loads, audits and reports share these functions, so they agree on what counts as a loaded document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomirror.functions.amounts import in_cents
from cargomirror.functions.cleansing import to_money
from cargomirror.operators.filters import filter_not_null
from cargomirror.operators.joins import attach_all, attach_greatest, join_on
from cargomirror.operators.versions import keep_last_sequentially
from cargomirror.plans.spec import LoadGroup
from cargomirror.sources import Source
from cargomirror.sources.schemas import CURSOR


def read_headers(
    source: Source, group: LoadGroup, after: int | None = None, upto: int | None = None
) -> DataFrame:
    """Read all versions of the group's raw headers within a cursor range."""
    headers_df = source.read(group.table, group.kind, after, upto)
    return filter_not_null(headers_df, group.required) if group.required else headers_df


def get_latest_versions(
    headers_df: DataFrame,
    group: LoadGroup,
    within: Sequence[str] = (),
    order: Sequence[str] = (CURSOR,),
) -> DataFrame:
    """Deduplicate headers on the group's version keys, comparing the keys as the replica stores them."""
    return keep_last_sequentially(
        headers_df,
        [group.header.cleansed(key) for key in group.version_keys],
        order,
        within,
    )


def read_current_headers(source: Source, group: LoadGroup) -> DataFrame:
    """Read the deduplicated headers that a full load keeps, before cleansing."""
    return get_latest_versions(read_headers(source, group), group)


def read_lookup(source: Source, group: LoadGroup) -> DataFrame:
    """Read the group's lookup table and cleanse every column except the join key.

    Amounts keep a wide type here, so an overflow fails a load only if the amount is joined to a stored header.
    """
    lookup, rules = group.lookup, group.header.rules
    cleansed_columns = {
        name: in_cents(name) if rules[name] is to_money else rules[name](name)
        for name in lookup.columns
    }
    return (
        source.read(lookup.table)
        .selectExpr(lookup.key, *lookup.columns)
        .withColumns(cleansed_columns)
    )


def join_top_lookup_match(
    headers_df: DataFrame, source: Source, group: LoadGroup
) -> DataFrame:
    """Left join each header to its highest lookup match, ordered by the lookup columns."""
    if group.lookup is None:
        return headers_df
    lookup = group.lookup
    return attach_greatest(
        headers_df.drop(*lookup.columns),
        read_lookup(source, group),
        lookup.key,
        lookup.columns,
    )


def join_all_lookup_matches(
    headers_df: DataFrame, source: Source, group: LoadGroup
) -> DataFrame:
    """Left join headers to the lookup table, repeating each header once per match."""
    return attach_all(
        headers_df.drop(*group.lookup.columns),
        source.pinned(read_lookup(source, group)),
        group.lookup.key,
    )


def with_joined_row_count(
    headers_df: DataFrame, source: Source, group: LoadGroup
) -> DataFrame:
    """Add ``joined_rows``, the number of rows ``join_all_lookup_matches`` would produce for each header."""
    key = group.lookup.key
    counts_df = (
        source.read(group.lookup.table)
        .groupBy(F.rtrim(key).alias(key))
        .agg(F.count("*").alias("joined_rows"))
    )
    return join_on(headers_df, counts_df, key, "left").withColumn(
        "joined_rows", F.expr("coalesce(joined_rows, 1)")
    )
