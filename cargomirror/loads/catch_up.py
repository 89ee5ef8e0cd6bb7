"""Catch-up and backfill loads that replay many scheduled runs in a single job.

After an outage or for a new replica, these append the same rows as the scheduled runs would, using a few
shuffles instead of one Spark job per run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.loads.incremental import (
    RowsWritten,
    check_batch_size,
    log_rows_written,
    require_cursor,
    stage_batch,
)
from cargomirror.operators.joins import join_on
from cargomirror.plans import replays
from cargomirror.plans.batches import prefilter_lookup
from cargomirror.plans.documents import read_headers, join_top_lookup_match
from cargomirror.plans.groups import (
    AIR_EXPORT,
    AIR_IMPORT,
    CREDIT_INVOICE,
    JOBS,
    SEA_IMPORT,
)
from cargomirror.plans.jobs import (
    JOB_OFFSET,
    get_excluded_job_numbers,
    get_new_job_rows,
)
from cargomirror.plans.spec import LoadGroup
from cargomirror.scratch import checkpoint_reliably
from cargomirror.sinks import Replica, open_replica
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR, POSTED_AT


@dataclass(frozen=True)
class ReplayResult:
    """Result of a replay: rows written per table, and the cursor, keys and run of each loaded header."""

    written: RowsWritten
    survivors: DataFrame
    run_column: str

    def label(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows of ``stored_df`` that this replay appended, with their run as the first column."""
        runs_df = self.survivors.select(self.run_column, CURSOR)
        return stored_df.join(runs_df, CURSOR).selectExpr(
            self.run_column, *stored_df.columns
        )


def catch_up(
    source: Source, replica: Replica, group: LoadGroup, batch_size: int | None = None
) -> ReplayResult:
    """Load the backlog as repeated runs of ``batch_size`` rows would. Defaults to the group's standard batch size."""
    require_cursor(group)
    check_batch_size(batch_size)
    effective_batch_size = batch_size or group.standard_batch
    with replica.transaction(group.header) as transaction:
        watermark = transaction.resume_point
        if group.lookup and watermark is not None:
            backlog_df = source.pinned(read_headers(source, group, watermark))
            source = prefilter_lookup(
                backlog_df, backlog_df.count(), source, group
            ).replacing(group.table, backlog_df)
        header_runs_df = checkpoint_reliably(
            replays.replay_limited_runs(source, group, watermark, effective_batch_size)
        )
        headers_df = _read_surviving_headers(source, group, watermark, header_runs_df)
        if group.lookup:
            headers_df = replays.join_last_lookup_in_batch(
                headers_df, source, group, effective_batch_size
            )
        batch_df = group.header.cleanse(headers_df)
        rows_written = stage_batch(
            transaction,
            source,
            group,
            batch_df,
            lambda lines_df: _assign_lines_to_runs(
                lines_df, group, header_runs_df, "batch_no"
            ),
        )
    return ReplayResult(log_rows_written(rows_written), header_runs_df, "batch_no")


def catch_up_jobs(
    source: Source,
    replica: Replica,
    batch_size: int | None = None,
    job_offset: int = JOB_OFFSET,
) -> RowsWritten:
    """Load the new jobs as repeated runs of ``load_group`` without ``whole_jobs`` would."""
    check_batch_size(batch_size)
    with replica.transaction(JOBS.header) as transaction:
        last_id = transaction.resume_point
        new_jobs_df = get_new_job_rows(
            source,
            get_excluded_job_numbers(source, replica.read(JOBS.header), job_offset),
            last_id is not None,
        )
        batch_df = (
            None
            if new_jobs_df is None
            else replays.replay_limited_job_runs(
                new_jobs_df, last_id, batch_size or JOBS.standard_batch
            )
        )
        rows_written = stage_batch(transaction, source, JOBS, batch_df)
    return log_rows_written(rows_written)


def backfill_nightly(
    source: Source, replica: Replica, group: LoadGroup
) -> ReplayResult:
    """Append the rows that end-of-day runs would have loaded, missing the same late-arriving headers and lines."""
    require_cursor(group)

    def drop_late_lines(lines_df: DataFrame) -> DataFrame:
        return _assign_lines_to_runs(
            lines_df, group, header_runs_df, "run_date"
        ).filter(f"CAST({POSTED_AT} AS DATE) <= run_date")

    with replica.transaction(group.header) as transaction:
        header_runs_df = checkpoint_reliably(
            replays.replay_nightly_runs(source, group, transaction.resume_point)
        )
        headers_df = join_top_lookup_match(
            _read_surviving_headers(
                source, group, transaction.resume_point, header_runs_df
            ),
            source,
            group,
        )
        rows_written = stage_batch(
            transaction,
            source,
            group,
            group.header.cleanse(headers_df),
            drop_late_lines,
        )
    return ReplayResult(log_rows_written(rows_written), header_runs_df, "run_date")


def catch_up_invoices(
    spark: SparkSession,
    source: Source | str,
    replica: Replica | str | None = None,
    batch_size: int | None = None,
    with_lines: bool = False,
) -> DataFrame:
    """Catch up customer invoices and return the new ones with their ``batch_no``."""
    group = CREDIT_INVOICE if with_lines else CREDIT_INVOICE.without_lines()
    replica = open_replica(spark, replica)
    return catch_up(open_source(spark, source), replica, group, batch_size).label(
        replica.read(group.header)
    )


def catch_up_import_cargo(
    spark: SparkSession,
    source: Source | str,
    replica: Replica | str | None = None,
    batch_size: int | None = None,
) -> DataFrame:
    """Catch up import bills of lading and return their new cargo lines with the bill's ``batch_no``."""
    replica = open_replica(spark, replica)
    replay = catch_up(open_source(spark, source), replica, SEA_IMPORT, batch_size)
    return replay.label(replica.read(SEA_IMPORT.detail))


def catch_up_export_waybills(
    spark: SparkSession,
    source: Source | str,
    replica: Replica | str | None = None,
    batch_size: int | None = None,
    with_lines: bool = False,
) -> DataFrame:
    """Catch up export air waybills and return each one's ``batch_no`` and the batch slots its cost sheets used."""
    group = AIR_EXPORT if with_lines else AIR_EXPORT.without_lines()
    replay = catch_up(
        open_source(spark, source), open_replica(spark, replica), group, batch_size
    )
    return replay.survivors.select("batch_no", CURSOR, "job_no", "awb_no", "slots_used")


def backfill_import_waybills(
    spark: SparkSession, source: Source | str, replica: Replica | str | None = None
) -> DataFrame:
    """Backfill the nightly history of import air waybills and return them with their ``run_date``."""
    replica = open_replica(spark, replica)
    return backfill_nightly(open_source(spark, source), replica, AIR_IMPORT).label(
        replica.read(AIR_IMPORT.header)
    )


def _read_surviving_headers(
    source: Source, group: LoadGroup, watermark: int | None, header_runs_df: DataFrame
) -> DataFrame:
    key_columns = [
        name
        for name in header_runs_df.columns
        if name in group.source_columns and name != CURSOR
    ]
    return read_headers(source, group, watermark).join(
        header_runs_df.drop(*key_columns), CURSOR
    )


def _assign_lines_to_runs(
    lines_df: DataFrame, group: LoadGroup, header_runs_df: DataFrame, run_column: str
) -> DataFrame:
    """Tag each line with the run that loads it. Lines joined by document number load once per run with that number."""
    join_key = group.lines.parent
    if join_key == CURSOR:
        return join_on(lines_df, header_runs_df.select(run_column, CURSOR), CURSOR)
    run_keys_df = header_runs_df.select(
        run_column, F.rtrim(group.header.cleansed(join_key)).alias(join_key)
    ).distinct()
    return join_on(lines_df, run_keys_df, join_key)
