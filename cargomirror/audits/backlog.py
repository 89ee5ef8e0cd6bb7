"""Audit load watermarks and backlogs as of a given date, and preview the next batches."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cargomirror.frames import union_all
from cargomirror.functions.dates import timestamp_ntz_literal
from cargomirror.operators.joins import prefilter
from cargomirror.operators.ordering import get_first_n_per_key
from cargomirror.plans.groups import CURSOR_GROUPS, JOBS
from cargomirror.plans.jobs import JOB_OFFSET, get_job_page
from cargomirror.plans.periods import YEAR_START
from cargomirror.plans.spec import LoadGroup
from cargomirror.plans.stacked import LOAD_GROUP, read_group_headers
from cargomirror.scratch import checkpoint_reliably
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR, POSTED_AT


def resume_points(
    spark: SparkSession, source: Source | str, as_of: date = YEAR_START
) -> DataFrame:
    """Return each group's watermark after a load on ``as_of``, with backlog and missed row counts.

    ``backlog_rows`` are pending above the watermark. ``missed_rows`` were posted below it after the
    load, so no later run will load them.
    """
    headers_df = read_group_headers(
        open_source(spark, source), CURSOR_GROUPS, CURSOR, POSTED_AT
    )
    return (
        _with_watermark(headers_df, as_of)
        .groupBy(LOAD_GROUP, "watermark")
        .agg(
            F.max(CURSOR).alias("source_max_trx_no"),
            F.count_if(F.expr(f"watermark IS NULL OR {CURSOR} > watermark")).alias(
                "backlog_rows"
            ),
            F.count_if(
                F.expr(f"{CURSOR} < watermark") & ~_is_posted_before(as_of)
            ).alias("missed_rows"),
        )
    )


def next_batch_slots(
    spark: SparkSession,
    source: Source | str,
    as_of: date = YEAR_START,
    batch_sizes: Mapping[str, int] | None = None,
) -> DataFrame:
    """Return the cursor in each slot of every group's first size-limited batch after ``as_of``.

    A header fills one slot per lookup row. Groups missing from ``batch_sizes`` use their standard
    batch size.
    """
    source = open_source(spark, source)
    size_by_group = {
        group.name: group.standard_batch for group in CURSOR_GROUPS
    } | dict(batch_sizes or {})
    headers_df = read_group_headers(
        source, CURSOR_GROUPS, CURSOR, POSTED_AT, lookup_key=_lookup_key
    )
    backlog_df = _with_watermark(headers_df, as_of).filter(
        f"watermark IS NULL OR {CURSOR} > watermark"
    )
    join_keys = [LOAD_GROUP, "lookup_key"]
    # Each header fills at least one slot, so only a group's first max_size headers can be in its batch.
    max_size = max(size_by_group.values())
    candidates_df = checkpoint_reliably(
        get_first_n_per_key(backlog_df, LOAD_GROUP, [CURSOR], max_size, "place")
    )
    lookup_keys_df = union_all(
        source.read(group.lookup.table)
        .select(F.lit(group.name), _lookup_key(group))
        .toDF(*join_keys)
        for group in CURSOR_GROUPS
        if group.lookup
    )
    match_counts_df = (
        prefilter(
            lookup_keys_df, candidates_df, max_size * len(size_by_group), join_keys
        )
        .groupBy(*join_keys)
        .count()
    )
    size = F.create_map(
        *[F.lit(value) for entry in size_by_group.items() for value in entry]
    )[F.col(LOAD_GROUP)]
    return (
        candidates_df.join(match_counts_df, join_keys, "left")
        .withColumns({"slots": F.expr("coalesce(count, 1)"), "size": size})
        .withColumn(
            "last_slot",
            F.sum("slots").over(Window.partitionBy(LOAD_GROUP).orderBy(CURSOR)),
        )
        .filter("last_slot - slots < size")
        .selectExpr(
            LOAD_GROUP,
            "explode(sequence(last_slot - slots + 1, least(last_slot, size))) AS slot",
            CURSOR,
        )
        .withColumn("slot", F.expr("CAST(slot AS INT)"))
    )


def next_job_page(
    spark: SparkSession,
    source: Source | str,
    as_of: date = YEAR_START,
    size: int = JOBS.standard_batch,
    offset: int = JOB_OFFSET,
) -> DataFrame:
    """Return the next page of job IDs and numbers, assuming one replica row per job created before ``as_of``."""
    source = open_source(spark, source)
    last_id = source.posted(before=as_of).read(JOBS.table).count()
    return get_job_page(source, last_id, size, offset).select("id", "job_no")


def _is_posted_before(as_of: date) -> Column:
    return F.col(POSTED_AT) < timestamp_ntz_literal(as_of)


def _with_watermark(df: DataFrame, as_of: date) -> DataFrame:
    watermarks_df = (
        df.filter(_is_posted_before(as_of))
        .groupBy(LOAD_GROUP)
        .agg(F.max(CURSOR).alias("watermark"))
    )
    # Safe to broadcast: there is only one row per group.
    return df.join(F.broadcast(watermarks_df), LOAD_GROUP, "left")


def _lookup_key(group: LoadGroup) -> Column:
    return F.rtrim(group.lookup.key) if group.lookup else F.expr("CAST(NULL AS STRING)")
