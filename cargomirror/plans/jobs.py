"""Freight job queries. Jobs have no cursor, so a job is new if its number is not in the replica."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomirror.operators.filters import filter_not_deleted, filter_not_null
from cargomirror.operators.joins import children_of, filter_not_in, filter_new_keys
from cargomirror.operators.ordering import get_first_n, add_row_number
from cargomirror.plans.batches import prefilter_lookup
from cargomirror.plans.documents import join_all_lookup_matches, with_joined_row_count
from cargomirror.plans.groups import JOBS
from cargomirror.plans.spec import GENERATED_ID
from cargomirror.scratch import checkpoint_reliably
from cargomirror.sources import Source

# Number of leading rows in the job table, ordered by job number, that are never replicated.
JOB_OFFSET = 17


def read_active_job_rows(source: Source) -> DataFrame:
    """Read non-deleted job rows with a non-null ``job_no``, trimming its trailing spaces."""
    return filter_not_deleted(
        filter_not_null(source.read(JOBS.table), "job_no")
    ).withColumn("job_no", F.rtrim("job_no"))


def get_active_job_numbers(source: Source) -> DataFrame:
    """Return the distinct job numbers of active jobs."""
    return read_active_job_rows(source).select("job_no").distinct()


def get_skipped_job_numbers(source: Source, offset: int = JOB_OFFSET) -> DataFrame:
    """Return the job numbers of the first ``offset`` rows by ``job_no``, including deleted jobs."""
    return get_first_n(
        filter_not_null(source.read(JOBS.table).select("job_no"), "job_no"),
        ["job_no"],
        offset,
    )


def get_excluded_job_numbers(
    source: Source, job_master_df: DataFrame, offset: int = JOB_OFFSET
) -> DataFrame:
    """Return the job numbers to exclude from a run: those skipped by ``offset`` or already in ``job_master_df``."""
    return get_skipped_job_numbers(source, offset).unionByName(
        job_master_df.select("job_no")
    )


def get_next_job_batch(
    source: Source,
    excluded_df: DataFrame,
    last_id: int | None,
    batch_size: int | None = None,
    whole_jobs: bool = True,
) -> DataFrame | None:
    """Return job master rows for active jobs not in ``excluded_df``, with IDs starting after ``last_id``.

    Returns None if a resumed or limited run finds no jobs. ``batch_size`` counts job numbers if ``whole_jobs``, else rows.
    """
    batch_df = get_new_job_rows(source, excluded_df, last_id is not None, batch_size)
    if batch_df is None:
        return None
    if batch_size is not None and not whole_jobs:
        batch_df = get_first_n(batch_df, batch_df.columns, batch_size)
    return add_row_number(
        batch_df, batch_df.columns, GENERATED_ID, first=(last_id or 0) + 1
    )


def get_new_job_rows(
    source: Source,
    excluded_df: DataFrame,
    is_resumed: bool,
    max_jobs: int | None = None,
) -> DataFrame | None:
    """Return new job master rows without IDs, optionally limited to the lowest ``max_jobs`` job numbers."""
    jobs_df = filter_new_keys(
        source.pinned(filter_not_deleted(source.read(JOBS.table))),
        excluded_df,
        "job_no",
    )
    if max_jobs is not None:
        job_numbers_df = jobs_df.groupBy(F.rtrim("job_no")).agg(
            F.min("job_no").alias("job_no")
        )
        jobs_df = children_of(
            jobs_df,
            get_first_n(job_numbers_df, ["job_no"], max_jobs),
            "job_no",
            unique_parents=True,
        )
    # Checkpoint to avoid recomputation, since the join with the job totals reads the jobs twice.
    jobs_df = checkpoint_reliably(jobs_df)
    if is_resumed or max_jobs is not None:
        # Few jobs remain, so prefilter the job totals to avoid shuffling the whole table.
        new_row_count = jobs_df.count()
        if not new_row_count:
            return None
        source = prefilter_lookup(jobs_df, new_row_count, source, JOBS)
    return JOBS.header.cleanse(join_all_lookup_matches(jobs_df, source, JOBS))


def get_job_page(
    source: Source, last_id: int, page_size: int, offset: int = JOB_OFFSET
) -> DataFrame:
    """Return job number and ID for the ``page_size`` job master rows after the first ``last_id + offset`` source rows.

    Offset pagination assumes one stored row per source row. Deleted jobs and duplicate job totals break
    that assumption, so successive pages overlap or leave gaps. Loads use ``get_next_job_batch`` instead.
    """
    jobs_df = source.read(JOBS.table)
    skipped_df = get_first_n(
        jobs_df.select("job_no"), [F.asc_nulls_last("job_no")], last_id + offset
    )
    remaining_df = filter_not_deleted(
        filter_not_in(filter_not_null(jobs_df, "job_no"), skipped_df, "job_no")
    ).select("job_no")
    # Joining the totals can repeat a job but never drops one, so only the first `page_size` jobs are needed.
    exploded_df = with_joined_row_count(
        get_first_n(remaining_df, ["job_no"], page_size), source, JOBS
    ).selectExpr(
        f"explode(array_repeat(job_no, CAST(least(joined_rows, {page_size:d}) AS INT))) AS job_no"
    )
    return add_row_number(
        get_first_n(exploded_df, ["job_no"], page_size),
        ["job_no"],
        GENERATED_ID,
        first=last_id + 1,
    )
