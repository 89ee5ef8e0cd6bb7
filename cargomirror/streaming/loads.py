"""Streaming loads into the append-only replica. Only headers are streamed; lookups and lines are read per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cargomirror.functions.amounts import as_total
from cargomirror.loads.incremental import (
    RowsWritten,
    load_group,
    log_rows_written,
    stage_batch,
)
from cargomirror.operators.filters import filter_cursor_range, filter_not_null
from cargomirror.operators.joins import children_of, join_on, prefilter
from cargomirror.operators.ordering import get_first_n
from cargomirror.plans.documents import read_headers
from cargomirror.plans.groups import JOBS, SALES_LEDGER
from cargomirror.plans.jobs import (
    JOB_OFFSET,
    get_next_job_batch,
    get_skipped_job_numbers,
)
from cargomirror.plans.spec import LoadGroup
from cargomirror.scratch import checkpoint_reliably
from cargomirror.sinks import ParquetReplica, Replica
from cargomirror.sinks.commits import COMMIT_NO, CommitFolder
from cargomirror.sources import Arrivals, ParquetSource, Source
from cargomirror.sources.base import apply_read_filters
from cargomirror.sources.schemas import CURSOR
from cargomirror.storage import Location
from cargomirror.streaming.runner import start


def stream_group(
    arrivals: Arrivals,
    source: Source,
    replica: Replica,
    group: LoadGroup,
    checkpoint_dir: str,
    every: str | None = None,
    job_offset: int = JOB_OFFSET,
) -> StreamingQuery:
    """Start loading ``arrivals``, a stream of the group's header table, into the replica.

    Micro-batch loads are idempotent. Versioned documents are filtered by the high-water mark, so an old version
    is never appended after a newer one. Jobs and ledger entries are unversioned and can load in any order.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not group.has_cursor:
            deferred_store = CommitFolder(
                Location(source.spark, checkpoint_dir) / "held_jobs"
            )
            candidates_df, skipped_df = _defer_skipped_jobs(
                batch_df, batch_id, source, deferred_store, job_offset
            )
            _load_new_jobs(candidates_df, skipped_df, source, replica, group)
        elif group.version_keys:
            load_group(source.replacing(group.table, batch_df), replica, group)
        else:
            _load_new_rows(source.replacing(group.table, batch_df), replica, group)

    # Filter and project on the stream itself; the optimizer cannot push down from a micro-batch to the file scan.
    pruned_stream = arrivals.transform(
        lambda df: apply_read_filters(df, group.kind).selectExpr(*group.source_columns)
    )
    return start(pruned_stream, process_batch, checkpoint_dir, every)


def _defer_skipped_jobs(
    batch_df: DataFrame,
    batch_id: int,
    source: Source,
    deferred_store: CommitFolder,
    offset: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate job rows and the ``offset`` lowest job numbers seen so far, which must be skipped.

    Lower numbers may still arrive, so skipped rows are persisted in ``deferred_store``, alongside the stream's
    checkpoint, and are reconsidered in every later micro-batch.
    """
    with deferred_store.next_commit() as commit:
        is_replay = deferred_store.tags_of(commit.previous).get("batch") == str(
            batch_id
        )
        deferred_df = deferred_store.read(
            "rows",
            batch_df.schema,
            deferred_store.numbers()[: -1 if is_replay else None],
        )
        candidates_df = batch_df.unionByName(deferred_df.drop(COMMIT_NO))
        # Streamed rows may also be present in the source; avoid counting those twice.
        streamed_df = get_first_n(
            filter_not_null(candidates_df, "job_no").select("job_no"),
            ["job_no"],
            offset,
        )
        source_df = get_skipped_job_numbers(source, offset)
        skipped_df = checkpoint_reliably(
            get_first_n(
                source_df.union(streamed_df.exceptAll(source_df)), ["job_no"], offset
            )
        )
        if not is_replay:
            commit.write("rows", children_of(batch_df, skipped_df, "job_no"))
            commit.tag(batch=batch_id)
    return candidates_df, skipped_df


def _load_new_jobs(
    jobs_df: DataFrame,
    excluded_df: DataFrame,
    source: Source,
    replica: Replica,
    group: LoadGroup,
) -> RowsWritten:
    """Append jobs that are not yet in the replica, skipping the job numbers in ``excluded_df``."""
    with replica.transaction(group.header) as transaction:
        last_id = transaction.resume_point
        if last_id is not None:
            existing_df = replica.read(group.header).select("job_no")
            excluded_df = excluded_df.unionByName(
                prefilter(existing_df, jobs_df, jobs_df.count(), [F.rtrim("job_no")])
            )
        new_df = get_next_job_batch(
            source.replacing(group.table, jobs_df), excluded_df, last_id
        )
        rows_written = stage_batch(transaction, source, group, new_df)
    return log_rows_written(rows_written)


def _load_new_rows(source: Source, replica: Replica, group: LoadGroup) -> RowsWritten:
    """Append rows whose cursor value is not yet in the replica; only late-arriving rows need an anti-join."""
    with replica.transaction(group.header) as transaction:
        high_water_mark = transaction.resume_point
        new_df = read_headers(source, group, after=high_water_mark)
        if high_water_mark is not None:
            late_df = read_headers(source, group, upto=high_water_mark)
            late_count, min_cursor, max_cursor = late_df.agg(
                F.count("*"), F.min(CURSOR), F.max(CURSOR)
            ).first()
            if late_count:
                existing_df = filter_cursor_range(
                    replica.read(group.header).select(CURSOR),
                    CURSOR,
                    min_cursor - 1,
                    max_cursor,
                )
                new_df = new_df.unionByName(
                    join_on(
                        late_df,
                        prefilter(existing_df, late_df, late_count, [CURSOR]),
                        CURSOR,
                        "left_anti",
                    )
                )
        rows_written = stage_batch(
            transaction, source, group, group.header.cleanse(new_df)
        )
    return log_rows_written(rows_written)


def stream_available_to_replica(
    spark: SparkSession,
    folder: str,
    group: LoadGroup,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> ParquetReplica:
    """Stream the files currently in ``folder`` into the replica at ``root``, which also stores the checkpoint."""
    source = ParquetSource(spark, folder)
    replica = ParquetReplica(spark, root)
    arrivals = source.stream(group.table, files_per_batch)
    stream_group(
        arrivals, source, replica, group, f"{replica.root.uri}/_progress/{group.name}"
    ).awaitTermination()
    return replica


def stream_sales_ledger(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream ledger entries, including late arrivals, into the replica exactly once and return the table."""
    return stream_available_to_replica(spark, folder, SALES_LEDGER, **options).read(
        SALES_LEDGER.header
    )


def stream_jobs(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Stream jobs and their cost lines into the replica; return each job's first id, line count and total cost."""
    replica = stream_available_to_replica(spark, folder, JOBS, **options)
    job_key = F.rtrim("job_no").alias("job_no")
    ids_df = (
        replica.read(JOBS.header).groupBy(job_key).agg(F.min("id").alias("first_id"))
    )
    costs_df = (
        replica.read(JOBS.detail)
        .groupBy(job_key)
        .agg(F.count("*").alias("lines"), F.sum("cost_amt").alias("cost"))
    )
    return ids_df.join(costs_df, "job_no", "left").select(
        "job_no",
        "first_id",
        F.zeroifnull("lines").alias("line_count"),
        as_total("cost").alias("cost_amt"),
    )
