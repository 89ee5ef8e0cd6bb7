"""Previews of each relational step of the loads, before value cleansing is applied."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.frames import union_all
from cargomirror.operators.filters import (
    filter_not_blank,
    filter_not_deleted,
    filter_not_null,
)
from cargomirror.operators.joins import attach_all, children_of, filter_new_keys
from cargomirror.operators.ordering import add_row_number, sort_evenly
from cargomirror.plans.documents import (
    read_current_headers,
    read_headers,
    with_joined_row_count,
)
from cargomirror.plans.groups import (
    AIR_EXPORT,
    CREDIT_INVOICE,
    CURSOR_GROUPS,
    CUSTOMER_RECEIPT,
    JOBS,
    SALES_LEDGER,
    SEA_EXPORT,
    SEA_IMPORT,
)
from cargomirror.plans.jobs import get_skipped_job_numbers
from cargomirror.plans.periods import YEAR_START
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR


def cost_lines_as_read(spark: SparkSession, source: Source | str) -> DataFrame:
    """Read ``job_cost_lines``, the largest source table, with its declared schema."""
    return open_source(spark, source).read("job_cost_lines")


def import_routes(spark: SparkSession, source: Source | str) -> DataFrame:
    """Select the route columns of import bills in travel order, aliased by route stage."""
    return read_headers(open_source(spark, source), SEA_IMPORT).selectExpr(
        CURSOR,
        "place_of_receipt AS received_at",
        "port_of_loading_name AS loaded_at",
        "etd_date AS sails",
        "port_of_discharge_name AS discharged_at",
        "eta_date AS arrives",
        "place_of_delivery AS delivered_at",
    )


def ledger_backlog(
    spark: SparkSession, source: Source | str, as_of: date = YEAR_START
) -> DataFrame:
    """Return the ledger entries above the high-water mark that a load on ``as_of`` would have reached."""
    source = open_source(spark, source)
    high_water_mark = (
        read_headers(source.posted(before=as_of), SALES_LEDGER)
        .agg(F.max(CURSOR))
        .first()[0]
    )
    return read_headers(source, SALES_LEDGER, after=high_water_mark).select(
        CURSOR, "posted_at", "ref_no", "local_amt"
    )


def undeleted_jobs(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return job rows whose status is neither deleted nor null."""
    return filter_not_deleted(open_source(spark, source).read(JOBS.table)).select(
        "job_no", "job_type", "status_code"
    )


def approvals_with_booking(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return customs approvals with a non-null booking number, including blank ones."""
    approvals = open_source(spark, source).read("customs_approvals")
    return filter_not_null(approvals, "booking_no").select(
        CURSOR, "booking_no", "customs_privilege"
    )


def cargo_with_bill_number(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return sea export cargo lines whose bill number is neither null nor blank."""
    lines = open_source(spark, source).read("cargo_lines", SEA_EXPORT.kind)
    return filter_not_blank(lines, "bl_no").select(
        "bl_no", "line_item_no", "container_no"
    )


def waybills_with_cost_sheets(spark: SparkSession, source: Source | str) -> DataFrame:
    """Left join current export waybills to all matching cost sheets on ``awb_no``."""
    source = open_source(spark, source)
    cost_sheets = source.read("air_cost_sheets").select(
        "awb_no", "flight_no", "k_net_amt"
    )
    return attach_all(
        read_current_headers(source, AIR_EXPORT).select(CURSOR, "awb_no"),
        cost_sheets,
        "awb_no",
    )


def lines_of_current_receipts(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the payment lines whose header remains after deduplication."""
    source = open_source(spark, source)
    lines = source.read("finance_lines", CUSTOMER_RECEIPT.kind)
    current_lines = children_of(
        lines,
        read_current_headers(source, CUSTOMER_RECEIPT),
        CURSOR,
        unique_parents=True,
    )
    return current_lines.select(
        CURSOR, "line_item_no", "paid_invoice_no", "receipt_local_amt"
    )


def unseen_jobs(
    spark: SparkSession, source: Source | str, as_of: date = YEAR_START
) -> DataFrame:
    """Return job rows whose job number did not exist before ``as_of``."""
    source = open_source(spark, source)
    existing = source.posted(before=as_of).read(JOBS.table)
    return filter_new_keys(source.read(JOBS.table), existing, "job_no").select(
        "job_no", "create_date_time", "status_code"
    )


def header_batch_sizes(spark: SparkSession, source: Source | str) -> DataFrame:
    """Count the rows that an initial load would append to each header table, without writing them."""
    source = open_source(spark, source)
    jobs = filter_new_keys(
        filter_not_deleted(source.read(JOBS.table)),
        get_skipped_job_numbers(source),
        "job_no",
    )
    job_counts = with_joined_row_count(jobs, source, JOBS).selectExpr(
        f"'{JOBS.header.name}' AS target_table",
        "coalesce(sum(joined_rows), 0) AS batch_rows",
    )
    document_counts = [
        read_current_headers(source, group).selectExpr(
            f"'{group.header.name}' AS target_table", "count(*) AS batch_rows"
        )
        for group in CURSOR_GROUPS
    ]
    return union_all([job_counts, *document_counts])


def newest_invoice_versions(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return the latest customer invoice (highest ``trx_no``) for each ``ref_no``."""
    return read_current_headers(open_source(spark, source), CREDIT_INVOICE).select(
        CURSOR, "ref_no", "invoice_no"
    )


def newest_export_waybills(spark: SparkSession, source: Source | str) -> DataFrame:
    """Deduplicate export waybills, keeping the latest per job and then the latest per waybill number."""
    return read_current_headers(open_source(spark, source), AIR_EXPORT).select(
        CURSOR, "job_no", "awb_no"
    )


def numbered_cost_lines(
    spark: SparkSession, source: Source | str, last_id: int = 0
) -> DataFrame:
    """Assign consecutive ids after ``last_id`` to cost lines, ordered by job, line number, item and amount."""
    sort_columns = ["job_no", "line_item_no", "item_code", "cost_amt"]
    return add_row_number(
        cost_lines_as_read(spark, source).select(*sort_columns),
        sort_columns,
        "id",
        first=last_id + 1,
    )


def invoice_lines_in_order(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return customer invoice lines in storage order: by header, then by line number."""
    lines = open_source(spark, source).read("finance_lines", CREDIT_INVOICE.kind)
    return sort_evenly(
        lines.select(CURSOR, "line_item_no", "item_code", "local_amt"),
        [CURSOR, "line_item_no"],
    )
