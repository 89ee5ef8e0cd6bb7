"""Build the batch of header rows that a single load run appends for a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomirror.operators.joins import prefilter
from cargomirror.operators.ordering import get_first_n
from cargomirror.plans.documents import (
    read_headers,
    get_latest_versions,
    join_top_lookup_match,
    join_all_lookup_matches,
)
from cargomirror.plans.spec import LoadGroup
from cargomirror.sources import Source
from cargomirror.sources.schemas import CURSOR


def get_next_batch(
    source: Source, group: LoadGroup, after: int | None, batch_size: int | None = None
) -> DataFrame | None:
    """Return the header rows to append past the cursor value ``after``, or None if no backlog is found.

    ``batch_size`` limits the row count after the lookup join and before deduplication. A header counts
    once per lookup match, so the result can have fewer than ``batch_size`` rows.
    """
    if batch_size is not None:
        return _build_limited_batch(source, group, after, batch_size)
    if after is None:
        return _build_full_batch(read_headers(source, group), source, group)
    backlog_df = source.pinned(read_headers(source, group, after))
    backlog_count = backlog_df.count()
    return (
        _build_full_batch(
            backlog_df,
            prefilter_lookup(backlog_df, backlog_count, source, group),
            group,
        )
        if backlog_count
        else None
    )


def _build_full_batch(
    backlog_df: DataFrame, source: Source, group: LoadGroup
) -> DataFrame:
    return group.header.cleanse(
        join_top_lookup_match(get_latest_versions(backlog_df, group), source, group)
    )


def _build_limited_batch(
    source: Source, group: LoadGroup, after: int | None, batch_size: int
) -> DataFrame | None:
    # Find the batch's upper bound from the cursor column alone, so wide rows are read only for that range.
    max_cursor = (
        get_first_n(
            read_headers(source, group, after).select(CURSOR), [CURSOR], batch_size
        )
        .agg(F.max(CURSOR))
        .first()[0]
    )
    if max_cursor is None:
        return None
    batch_df = source.pinned(read_headers(source, group, after, max_cursor))
    order = [CURSOR]
    if group.lookup:
        order += group.lookup.columns
        batch_df = get_first_n(
            join_all_lookup_matches(
                batch_df, prefilter_lookup(batch_df, batch_size, source, group), group
            ),
            order,
            batch_size,
        )
    return group.header.cleanse(get_latest_versions(batch_df, group, order=order))


def prefilter_lookup(
    batch_df: DataFrame, batch_row_count: int, source: Source, group: LoadGroup
) -> Source:
    """Return the source with the group's lookup table prefiltered by the batch's join keys. Unmatched rows may remain."""
    if group.lookup is None:
        return source
    table, key = group.lookup.table, group.lookup.key
    lookup_df = source.narrowed(table, key, batch_df, batch_row_count).read(table)
    return source.replacing(
        table, prefilter(lookup_df, batch_df, batch_row_count, [F.rtrim(key)])
    )
