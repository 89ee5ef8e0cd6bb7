"""Compute the result of a long series of incremental runs in a single job.

Each run deduplicates independently, so the result differs from loading one large batch. Only cursors
and keys are processed here; the wide rows are fetched after deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargomirror.operators.batching import (
    assign_fixed_size_batches,
    assign_weighted_batches,
)
from cargomirror.operators.filters import filter_not_null
from cargomirror.operators.joins import join_exact
from cargomirror.operators.ordering import get_first_n_per_key, add_row_number
from cargomirror.plans.documents import (
    read_headers,
    read_lookup,
    get_latest_versions,
    with_joined_row_count,
)
from cargomirror.plans.spec import GENERATED_ID, LoadGroup
from cargomirror.plans.stacked import LOAD_GROUP
from cargomirror.sources import Source
from cargomirror.sources.schemas import CURSOR, POSTED_AT


def replay_limited_runs(
    source: Source, group: LoadGroup, after: int | None, batch_size: int
) -> DataFrame:
    """Return the cursor, keys and ``batch_no`` of the headers that runs of ``batch_size`` rows would append.

    Groups with a lookup also get ``slots_used``, the number of the header's joined rows in its batch.
    """
    key_columns = dict.fromkeys(
        [CURSOR, *group.version_keys, *([group.lookup.key] if group.lookup else [])]
    )
    backlog_df = read_headers(source, group, after).select(*key_columns)
    if group.lookup:
        batched_df = assign_weighted_batches(
            with_joined_row_count(backlog_df, source, group),
            CURSOR,
            "joined_rows",
            batch_size,
        )
    else:
        batched_df = assign_fixed_size_batches(backlog_df, CURSOR, batch_size)
    return get_latest_versions(batched_df, group, within=["batch_no"])


def join_last_lookup_in_batch(
    headers_df: DataFrame, source: Source, group: LoadGroup, batch_size: int
) -> DataFrame:
    """Left join each header to the last lookup row that fits in its batch, whose rank equals ``slots_used``."""
    lookup = group.lookup
    lookup_df = filter_not_null(read_lookup(source, group), lookup.key).withColumn(
        "_key", F.rtrim(lookup.key)
    )
    ranked_df = get_first_n_per_key(
        lookup_df.drop(lookup.key), "_key", lookup.columns, batch_size, "_rank"
    )
    join_condition = F.expr(f"rtrim({lookup.key}) = _key AND slots_used = _rank")
    return (
        headers_df.drop(*lookup.columns)
        .join(ranked_df, join_condition, "left")
        .drop("_key", "_rank")
    )


def replay_limited_job_runs(
    jobs_df: DataFrame, last_id: int | None, batch_size: int
) -> DataFrame:
    """Return the new job master rows that runs of ``batch_size`` rows would append, with IDs after ``last_id``.

    A stored job is never read again, so a row is loaded only if it is in the same batch as its job's first row.
    """
    numbered_df = add_row_number(jobs_df, jobs_df.columns, "_order").withColumn(
        "_job", F.rtrim("job_no")
    )
    job_stats_df = numbered_df.groupBy("_job").agg(
        F.min("_order").alias("_first"), F.count("*").alias("_rows")
    )
    candidates_df = (
        join_exact(numbered_df, job_stats_df.filter("_rows > 1"), ["_job"], "left")
        .select(
            *jobs_df.columns,
            "_order",
            F.expr("coalesce(_order - _first, 0) AS _behind"),
        )
        .filter(f"_behind < {batch_size:d}")
    )
    loaded_df = assign_weighted_batches(
        candidates_df, "_order", "1", batch_size, behind="_behind"
    ).filter("slots_used = 1")
    return add_row_number(
        loaded_df, ["_order"], GENERATED_ID, first=(last_id or 0) + 1
    ).select(*jobs_df.columns, GENERATED_ID)


def with_nightly_watermark(headers_df: DataFrame) -> DataFrame:
    """Add ``run_date``, the header's posting date, and ``watermark``, its group's maximum cursor before that date."""
    dated_df = headers_df.withColumn("run_date", F.to_date(POSTED_AT))
    prior_days_window = (
        Window.partitionBy(LOAD_GROUP)
        .orderBy("run_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # The window and broadcast handle only one row per group and day, regardless of the number of headers.
    watermarks_df = (
        dated_df.groupBy(LOAD_GROUP, "run_date")
        .agg(F.max(CURSOR).alias("highest"))
        .select(
            LOAD_GROUP,
            "run_date",
            F.max("highest").over(prior_days_window).alias("watermark"),
        )
    )
    return dated_df.join(F.broadcast(watermarks_df), [LOAD_GROUP, "run_date"])


def replay_nightly_runs(
    source: Source, group: LoadGroup, after: int | None
) -> DataFrame:
    """Return the cursor, keys and ``run_date`` of the headers that end-of-day runs would append."""
    backlog_df = read_headers(source, group, after).select(
        CURSOR, POSTED_AT, *group.version_keys
    )
    watermarked_df = with_nightly_watermark(
        backlog_df.withColumn(LOAD_GROUP, F.lit(group.name))
    )
    on_time_df = watermarked_df.filter(f"watermark IS NULL OR {CURSOR} > watermark")
    return get_latest_versions(
        on_time_df.select("run_date", CURSOR, *group.version_keys),
        group,
        within=["run_date"],
    )
