"""Load history in stages: one run per closing date, then one for everything since.

Each run reads only rows posted before its closing date. The replica then holds the version of each
document that was current at every closing, whereas a single load would keep only the latest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cargomirror.loads.incremental import load_group
from cargomirror.plans.groups import AIR_EXPORT, CUSTOMER_RECEIPT, JOBS
from cargomirror.plans.periods import YEAR_START
from cargomirror.plans.spec import LoadGroup
from cargomirror.sinks import ParquetReplica, Table
from cargomirror.sinks.commits import COMMIT_NO
from cargomirror.sources import Source, open_source


def load_in_stages(
    source: Source, replica: ParquetReplica, group: LoadGroup, closings: Sequence[date]
) -> list[int]:
    """Load up to each closing date, then the rest. Return the last commit number at the start and after each run."""
    last_commits = [replica.last_commit(group.header)]
    for closing_date in [*sorted(closings), None]:
        load_group(source.posted(before=closing_date), replica, group)
        last_commits.append(replica.last_commit(group.header))
    return last_commits


def rows_by_run(
    replica: ParquetReplica,
    table: Table,
    last_commits: Sequence[int],
    run_col: str = "run_no",
) -> DataFrame:
    """Return stored rows prefixed with their run number, or 0 for pre-existing rows. Empty runs have no commit."""
    when_clauses = " ".join(
        f"WHEN {COMMIT_NO} <= {commit_no} THEN {run_no}"
        for run_no, commit_no in enumerate(last_commits)
    )
    return (
        replica.history(table)
        .selectExpr(f"CASE {when_clauses} END AS {run_col}", "*")
        .drop(COMMIT_NO)
    )


def receipts_in_stages(
    spark: SparkSession,
    source: Source | str,
    replica: str | None = None,
    closings: Sequence[date] = (YEAR_START,),
    with_lines: bool = False,
) -> DataFrame:
    """Load and return customer payments by run. Payments posted below the high-water mark are never loaded."""
    group = CUSTOMER_RECEIPT if with_lines else CUSTOMER_RECEIPT.without_lines()
    return _load_table_in_stages(spark, source, replica, group, group.header, closings)


def waybill_pieces_in_stages(
    spark: SparkSession,
    source: Source | str,
    replica: str | None = None,
    closings: Sequence[date] = (YEAR_START,),
) -> DataFrame:
    """Load and return export air waybill pieces by run. Pieces are reloaded whenever their waybill number is."""
    return _load_table_in_stages(
        spark, source, replica, AIR_EXPORT, AIR_EXPORT.detail, closings
    )


def job_ids_in_stages(
    spark: SparkSession,
    source: Source | str,
    replica: str | None = None,
    closings: Sequence[date] = (YEAR_START,),
    with_lines: bool = False,
) -> DataFrame:
    """Load job master rows and return their IDs and runs. Each run adds new jobs and continues the ID sequence."""
    group = JOBS if with_lines else JOBS.without_lines()
    return _load_table_in_stages(
        spark, source, replica, group, group.header, closings
    ).select("id", "run_no", "job_no")


def _load_table_in_stages(
    spark: SparkSession,
    source: Source | str,
    root: str | None,
    group: LoadGroup,
    table: Table,
    closings: Sequence[date],
) -> DataFrame:
    replica = ParquetReplica(spark, root)
    return rows_by_run(
        replica,
        table,
        load_in_stages(open_source(spark, source), replica, group, closings),
    )
