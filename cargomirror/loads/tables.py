"""One function per replica table, which runs its load once and returns the stored rows.

All of them accept the options of ``load_table``: the ``replica`` to resume from and append to, a
``batch_size`` that limits the run, ``job_offset`` and ``with_lines``. The number of new rows is
logged; ``load_group`` and ``replicate`` return it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargomirror.frames import create_literal_df
from cargomirror.loads.incremental import load_group
from cargomirror.plans.groups import ALL_GROUPS, CUSTOMS
from cargomirror.plans.jobs import JOB_OFFSET
from cargomirror.sinks import ParquetReplica, Replica, open_replica
from cargomirror.sources import Source, open_source

_TARGETS = {
    target.name: (group, target) for group in ALL_GROUPS for target in group.targets
}


def load_table(
    spark: SparkSession,
    source: Source | str,
    table: str,
    replica: Replica | str | None = None,
    batch_size: int | None = None,
    job_offset: int = JOB_OFFSET,
    with_lines: bool = False,
) -> DataFrame:
    """Incrementally load one replica table and return its rows, creating a new replica if none is given.

    A line table is always loaded with its headers. A header table is loaded alone unless ``with_lines`` is set;
    the replica records this mode and rejects later loads in the other mode.
    """
    group, target = _TARGETS[table]
    if target is group.header and not with_lines:
        group = group.without_lines()
    replica = open_replica(spark, replica)
    load_group(open_source(spark, source), replica, group, batch_size, job_offset)
    return replica.read(target)


def job_master(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load non-deleted jobs, once per row of their sales, cost and profit totals, with consecutive IDs."""
    return load_table(spark, source, "job_master", **options)


def job_costing(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load the cost lines of the loaded jobs, without duplicating them for jobs that have several rows."""
    return load_table(spark, source, "job_costing", **options)


def air_export_awb(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load the latest export air waybill per job and then per waybill number, with its flight and charges."""
    return load_table(spark, source, "air_export_awb", **options)


def air_export_dimension(
    spark: SparkSession, source: Source | str, **options
) -> DataFrame:
    """Load the dimensions and weights of the pieces on the loaded export air waybills."""
    return load_table(spark, source, "air_export_dimension", **options)


def air_import_awb(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load the latest import air waybill for each job."""
    return load_table(spark, source, "air_import_awb", **options)


def sea_export_bl(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load the latest export bill of lading per job and then per bill number, with its booking."""
    return load_table(spark, source, "sea_export_bl", **options)


def sea_export_cargo(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load the containers, seals and weights on the loaded export bills of lading."""
    return load_table(spark, source, "sea_export_cargo", **options)


def sea_import_bl(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load the latest import bill of lading for each job."""
    return load_table(spark, source, "sea_import_bl", **options)


def sea_import_cargo(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load the goods and containers on the loaded import bills of lading."""
    return load_table(spark, source, "sea_import_cargo", **options)


def customs_privilege(
    spark: SparkSession, source: Source | str, **options
) -> DataFrame:
    """Load the latest customs approval for each booking."""
    return load_table(spark, source, "customs_privilege", **options)


def vendor_invoice(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load the latest version of each purchase invoice, with its VAT and payment record."""
    return load_table(spark, source, "vendor_invoice", **options)


def vendor_invoice_detail(
    spark: SparkSession, source: Source | str, **options
) -> DataFrame:
    """Load the lines of the loaded purchase invoices."""
    return load_table(spark, source, "vendor_invoice_detail", **options)


def credit_invoice(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load the latest version of each customer invoice, with its route and tax totals."""
    return load_table(spark, source, "credit_invoice", **options)


def credit_invoice_detail(
    spark: SparkSession, source: Source | str, **options
) -> DataFrame:
    """Load the lines of the loaded customer invoices."""
    return load_table(spark, source, "credit_invoice_detail", **options)


def customer_receipt(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load the latest version of each customer payment."""
    return load_table(spark, source, "customer_receipt", **options)


def customer_receipt_detail(
    spark: SparkSession, source: Source | str, **options
) -> DataFrame:
    """Load the lines that link each loaded payment to the invoices it settles."""
    return load_table(spark, source, "customer_receipt_detail", **options)


def sales_ledger(spark: SparkSession, source: Source | str, **options) -> DataFrame:
    """Load every sales ledger entry. Entries share numbers by design, so they are not deduplicated."""
    return load_table(spark, source, "sales_ledger", **options)


def rerun_approvals_load(
    spark: SparkSession, source: Source | str, root: str | None = None, runs: int = 2
) -> DataFrame:
    """Load customs approvals ``runs`` times, showing that a run without new rows adds no commit."""
    source, replica = open_source(spark, source), ParquetReplica(spark, root)
    report = [
        (
            run_no,
            load_group(source, replica, CUSTOMS)[CUSTOMS.header.name],
            replica.last_commit(CUSTOMS.header),
        )
        for run_no in range(1, runs + 1)
    ]
    return create_literal_df(
        spark, report, "run_no INT, rows_written BIGINT, commits INT"
    )
