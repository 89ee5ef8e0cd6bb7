"""Drain a backlog in batches with a limited number of joined rows.

The first ``single_runs`` batches run individually, each resuming from the replica, so that errors surface after
a few rows. A single catch-up job then appends all remaining batches. The stored rows are the same either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.loads.catch_up import catch_up, catch_up_jobs
from cargomirror.loads.incremental import load_group
from cargomirror.operators.joins import join_on
from cargomirror.plans.groups import JOBS, SEA_EXPORT
from cargomirror.plans.jobs import JOB_OFFSET
from cargomirror.sinks import ParquetReplica, Replica, open_replica
from cargomirror.sinks.commits import COMMIT_NO
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR


def drain_export_bills(
    spark: SparkSession,
    source: Source | str,
    root: str | None = None,
    batch_size: int = SEA_EXPORT.standard_batch,
    single_runs: int = 2,
) -> DataFrame:
    """Load new export bills and return each with its ``batch_no`` and its cargo line count in that batch.

    If the batch limit truncates a bill's bookings, the bill keeps the last booking within the limit.
    """
    source = open_source(spark, source)
    replica = ParquetReplica(spark, root)
    base_commit = replica.last_commit(SEA_EXPORT.header)
    for _ in range(single_runs):
        load_group(source, replica, SEA_EXPORT, batch_size)
    catch_up_batches = catch_up(
        source, replica, SEA_EXPORT, batch_size
    ).survivors.select(CURSOR, "batch_no")

    bills, lines = (
        replica.history(target).filter(f"{COMMIT_NO} > {base_commit}")
        for target in SEA_EXPORT.targets
    )
    commits = [
        commit_no
        for commit_no in replica.commits(SEA_EXPORT.header)
        if commit_no > base_commit
    ]
    batch_no = F.array_position(
        F.lit(commits).cast("array<int>"), F.col(COMMIT_NO)
    ) + F.expr("nvl(batch_no - 1, 0)")
    bills = bills.join(catch_up_batches, CURSOR, "left").select(
        batch_no.alias("batch_no"), *SEA_EXPORT.header.schema.names
    )

    # Every run that loads a bill number writes the same lines for it, so divide the total by the run count.
    bl_no = F.rtrim("bl_no").alias("bl_no")
    run_counts = bills.groupBy(bl_no).agg(F.count_distinct("batch_no").alias("runs"))
    line_counts = (
        lines.groupBy(bl_no)
        .count()
        .join(run_counts, "bl_no")
        .selectExpr("bl_no", "count DIV runs AS line_count")
    )
    return _with_line_count(bills, line_counts, "bl_no")


def drain_jobs(
    spark: SparkSession,
    source: Source | str,
    replica: Replica | str | None = None,
    batch_size: int = JOBS.standard_batch,
    job_offset: int = JOB_OFFSET,
    single_runs: int = 2,
) -> DataFrame:
    """Load new job master rows and return each with its ``batch_no`` and its job's stored cost line count.

    A job truncated by the batch limit is treated as loaded, and its remaining rows are never loaded.
    """
    source = open_source(spark, source)
    replica = open_replica(spark, replica)
    last_id = replica.highest(JOBS.header) or 0
    for _ in range(single_runs):
        load_group(source, replica, JOBS, batch_size, job_offset, whole_jobs=False)
    catch_up_jobs(source, replica, batch_size, job_offset)

    # Every batch except the last is full, so the batch number can be derived from the ID.
    jobs = replica.read(JOBS.header).filter(f"id > {last_id}")
    jobs = jobs.selectExpr(
        f"(id - {last_id + 1}) DIV {batch_size:d} + 1 AS batch_no", "*"
    )
    line_counts = (
        replica.read(JOBS.detail)
        .groupBy(F.rtrim("job_no").alias("job_no"))
        .agg(F.count("*").alias("line_count"))
    )
    return _with_line_count(jobs, line_counts, "job_no")


def _with_line_count(headers: DataFrame, line_counts: DataFrame, key: str) -> DataFrame:
    return join_on(headers, line_counts, key, "left").withColumn(
        "line_count", F.zeroifnull("line_count")
    )
