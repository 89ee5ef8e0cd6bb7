"""Resumable incremental load: read headers above the high-water mark and commit them with their lines."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.frames import create_literal_df, union_all
from cargomirror.operators.joins import children_of, prefilter
from cargomirror.plans.batches import get_next_batch
from cargomirror.plans.groups import ALL_GROUPS
from cargomirror.plans.jobs import (
    JOB_OFFSET,
    get_excluded_job_numbers,
    get_next_job_batch,
)
from cargomirror.plans.spec import LoadGroup
from cargomirror.sinks import Replica, open_replica
from cargomirror.sinks.base import StagedBatch, Transaction
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR

log = logging.getLogger(__name__)

RowsWritten = dict[str, int]
LineSelection = Callable[[DataFrame], DataFrame]


def replicate(
    spark: SparkSession,
    source: Source | str,
    replica: Replica | str,
    batch_sizes: Mapping[str, int] | None = None,
    job_offset: int = JOB_OFFSET,
    groups: Sequence[LoadGroup] = ALL_GROUPS,
    concurrency: int = len(ALL_GROUPS),
) -> DataFrame:
    """Load every group once and report ``target_table``, ``rows_written`` and ``status``.

    Each group loads its whole backlog unless ``batch_sizes`` sets a limit for its name. Groups are
    independent, so up to ``concurrency`` of them run in parallel. A failed group does not stop
    the others; its error is raised after they finish, and a rerun loads the missing rows.
    """
    source, replica, size_by_group = (
        open_source(spark, source),
        open_replica(spark, replica),
        batch_sizes or {},
    )
    if unknown_groups := size_by_group.keys() - {
        group.name for group in (*ALL_GROUPS, *groups)
    }:
        raise ValueError(
            f"batch sizes for unknown groups: {', '.join(sorted(unknown_groups))}"
        )

    def run_load(group: LoadGroup) -> RowsWritten:
        try:
            return load_group(
                source, replica, group, size_by_group.get(group.name), job_offset
            )
        except Exception as error:
            log.error("%s failed and published nothing: %s", group.name, error)
            raise

    with ThreadPoolExecutor(concurrency) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_load), group)
            for group in groups
        ]
    report = [
        (table, count, "loaded" if count else "no_new_rows")
        for future in futures
        for table, count in future.result().items()
    ]
    return create_literal_df(
        spark, report, "target_table STRING, rows_written BIGINT, status STRING"
    )


def replicate_repeatedly(
    spark: SparkSession,
    source: Source | str,
    replica: Replica | str | None = None,
    runs: int = 2,
    batch_sizes: Mapping[str, int] | None = None,
    job_offset: int = JOB_OFFSET,
) -> DataFrame:
    """Run ``replicate`` several times and union the reports, each tagged with its ``run_no``.

    The default is a full load followed by a run that confirms no backlog remains.
    """
    replica = open_replica(spark, replica)
    return union_all(
        replicate(spark, source, replica, batch_sizes, job_offset).select(
            F.lit(run_no).alias("run_no"), "*"
        )
        for run_no in range(1, runs + 1)
    )


def load_group(
    source: Source,
    replica: Replica,
    group: LoadGroup,
    batch_size: int | None = None,
    job_offset: int = JOB_OFFSET,
    whole_jobs: bool = True,
) -> RowsWritten:
    """Run one incremental load of a group and return the number of new rows per replica table.

    The replica's content is the only state between runs. The replica is append-only, so a document
    that is saved again in the source is appended again by a later run.

    ``batch_size`` counts rows after the lookup join, or job numbers if ``whole_jobs`` is set. If it is not,
    a job truncated by the limit is treated as loaded, and its remaining rows are never loaded.
    """
    check_batch_size(batch_size)
    with replica.transaction(group.header) as transaction:
        if group.has_cursor:
            batch = get_next_batch(source, group, transaction.resume_point, batch_size)
        else:
            excluded_jobs = get_excluded_job_numbers(
                source, replica.read(group.header), job_offset
            )
            batch = get_next_job_batch(
                source, excluded_jobs, transaction.resume_point, batch_size, whole_jobs
            )
        rows_written = stage_batch(transaction, source, group, batch)
    return log_rows_written(rows_written)


def stage_batch(
    transaction: Transaction,
    source: Source,
    group: LoadGroup,
    batch: DataFrame | None,
    select_lines: LineSelection | None = None,
) -> RowsWritten:
    """Stage a header batch and its lines in ``transaction``; ``select_lines`` overrides the line selection."""
    rows_written = {target.name: 0 for target in group.targets}
    if batch is not None:
        staged = transaction.append(group.header, batch)
        rows_written[group.header.name] = staged.count
        if staged.count and group.lines:
            lines = read_batch_lines(
                source,
                group,
                staged,
                transaction.resume_point is not None,
                select_lines,
            )
            rows_written[group.detail.name] = transaction.append(
                group.detail, lines
            ).count
    return rows_written


def read_batch_lines(
    source: Source,
    group: LoadGroup,
    staged: StagedBatch,
    resumed: bool = False,
    select_lines: LineSelection | None = None,
) -> DataFrame:
    """Return the cleansed lines of the staged headers.

    Joining against the headers as written, not as planned, keeps the two tables consistent even if
    the source changes during the run. Lines joined on the cursor are read for the batch's range
    only and sorted by ascending cursor to enable file skipping. In a ``resumed`` run, other lines
    are filtered before any shuffle, because only a few of them are needed.
    """
    table = group.lines.table
    join_key = group.lines.parent
    is_unique_key = join_key in (CURSOR, *group.version_keys)
    select_lines = select_lines or partial(
        children_of, parents=staged.rows, key=join_key, unique_parents=is_unique_key
    )
    if join_key == CURSOR:
        lines = source.read(
            table, group.kind, after=staged.lowest - 1, upto=staged.highest
        )
        # The join colocates a hot key's lines. Sorting on the input partition ID too redistributes them to avoid skew.
        lines = group.detail.cleanse(
            select_lines(lines.withColumn("_read_by", F.spark_partition_id())),
            "_read_by",
        )
        return lines.orderBy(CURSOR, "_read_by").drop("_read_by")
    lines = source.narrowed(table, join_key, staged.rows, staged.count).read(
        table, group.kind
    )
    if resumed:
        lines = prefilter(lines, staged.rows, staged.count, [F.rtrim(join_key)])
    return group.detail.cleanse(select_lines(lines))


def check_batch_size(size: int | None) -> None:
    """Raise ``ValueError`` for a batch size below 1, with which a run could never make progress."""
    if size is not None and size < 1:
        raise ValueError(f"a batch size must be at least 1, not {size}")


def require_cursor(group: LoadGroup) -> None:
    """Raise ``ValueError`` if the group has no cursor to use as a high-water mark, as with the job group."""
    if not group.has_cursor:
        raise ValueError(
            f"group {group.name} has no cursor; a plain load already takes all that the replica lacks"
        )


def log_rows_written(rows_written: RowsWritten) -> RowsWritten:
    """Log the per-table row counts of a committed batch and return them unchanged."""
    for table, count in rows_written.items():
        log.info("%s: %d new rows", table, count)
    return rows_written
