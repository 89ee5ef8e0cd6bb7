"""Reconcile amounts between source and replica, headers and lines, and documents and the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.frames import union_all
from cargomirror.functions.amounts import TOTAL_TYPE, as_total, in_cents, total
from cargomirror.functions.dates import month_of
from cargomirror.functions.keys import trimmed_or_null
from cargomirror.operators.filters import filter_not_null
from cargomirror.plans.finance import (
    GROSS_AMOUNT_COLUMNS,
    read_current_finance_docs,
    gross_amount,
    read_line_amounts,
)
from cargomirror.plans.groups import (
    CREDIT_INVOICE,
    CUSTOMER_RECEIPT,
    INVOICES_AND_RECEIPTS,
    SALES_LEDGER,
)
from cargomirror.plans.jobs import get_active_job_numbers
from cargomirror.plans.stacked import case_when, filter_by_doc_kind
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR, KIND, POSTED_AT

# VAT included in each document kind's gross amount but not in its lines.
_INCLUDED_VAT = {
    "vendor_invoice": "vat_amt",
    "credit_invoice": "total_local_vat_amt",
    "customer_receipt": "0",
}


def finance_control_totals(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compare source and loaded amounts per kind and month, splitting the gap into dropped versions and rounding."""
    source = open_source(spark, source)
    amount = case_when(
        KIND,
        {kind: F.zeroifnull(column) for kind, column in GROSS_AMOUNT_COLUMNS.items()},
    )
    columns = [KIND, month_of(POSTED_AT).alias("posted_month"), amount.alias("amount")]
    # Ledger entries are all loaded, so only the other kinds go through deduplication.
    source_df = filter_by_doc_kind(
        source.read("finance_docs"), [*INVOICES_AND_RECEIPTS, SALES_LEDGER]
    ).select(
        *columns,
        F.expr("true AS in_source"),
        F.expr(f"{KIND} = '{SALES_LEDGER.kind}' AS loaded"),
    )
    deduplicated_df = read_current_finance_docs(source, INVOICES_AND_RECEIPTS).select(
        *columns, F.expr("false AS in_source"), F.expr("true AS loaded")
    )
    return (
        union_all([source_df, deduplicated_df])
        .groupBy(KIND, "posted_month")
        .agg(
            F.count_if("in_source").alias("source_rows"),
            F.expr("sum(IF(in_source, amount, 0))").alias("source_amt"),
            F.expr("sum(IF(loaded, amount, 0))").alias("kept_amt"),
            F.count_if("loaded").alias("loaded_rows"),
            total("amount", where="loaded").alias("loaded_amt"),
        )
        .selectExpr(
            KIND,
            "posted_month",
            "source_rows",
            "CAST(source_amt AS DECIMAL(38,4)) AS source_amt",
            "CAST(source_amt - kept_amt AS DECIMAL(38,4)) AS dropped_amt",
            "loaded_rows",
            "loaded_amt",
            "CAST(kept_amt - loaded_amt AS DECIMAL(38,4)) AS rounding_gap",
        )
    )


def invoice_line_reconciliation(spark: SparkSession, source: Source | str) -> DataFrame:
    """Find current invoices and payments whose lines do not sum to the header amount net of VAT."""
    source = open_source(spark, source)
    net_amount = case_when(
        KIND,
        {
            kind: in_cents(GROSS_AMOUNT_COLUMNS[kind]) - in_cents(vat)
            for kind, vat in _INCLUDED_VAT.items()
        },
    )
    documents_df = read_current_finance_docs(source, INVOICES_AND_RECEIPTS).select(
        KIND, CURSOR, net_amount.alias("net")
    )
    line_totals_df = (
        read_line_amounts(source)
        .groupBy(KIND, CURSOR)
        .agg(F.count("*").alias("lines"), F.sum("amount").alias("summed"))
    )
    return (
        documents_df.join(line_totals_df, [KIND, CURSOR], "left")
        .select(
            KIND,
            CURSOR,
            as_total("net").alias("header_amt"),
            F.zeroifnull("lines").alias("line_count"),
            as_total("summed").alias("line_amt"),
            as_total("net - coalesce(summed, 0)").alias("difference"),
        )
        .filter("difference != 0")
    )


def job_cost_reconciliation(spark: SparkSession, source: Source | str) -> DataFrame:
    """Compare each active job's recorded cost (the highest, if there are several) with the sum of its cost lines."""
    source = open_source(spark, source)
    job_key = F.rtrim("job_no").alias("job_no")
    recorded_costs_df = (
        filter_not_null(source.read("job_totals"), "job_no")
        .groupBy(job_key)
        .agg(F.max(in_cents("total_cost_amt")).cast(TOTAL_TYPE).alias("recorded_cost"))
    )
    line_totals_df = (
        filter_not_null(source.read("job_cost_lines"), "job_no")
        .groupBy(job_key)
        .agg(F.count("*").alias("line_count"), total("cost_amt").alias("line_cost"))
    )
    # All three join inputs have one row per job and are already partitioned by the join key.
    return (
        get_active_job_numbers(source)
        .join(recorded_costs_df, "job_no", "left")
        .join(line_totals_df, "job_no", "left")
        .withColumns(
            {
                "line_count": F.zeroifnull("line_count"),
                "line_cost": as_total("line_cost"),
            }
        )
        .withColumn("difference", F.expr("recorded_cost - line_cost"))
    )


def ledger_document_reconciliation(
    spark: SparkSession, source: Source | str
) -> DataFrame:
    """Reconcile the sales ledger with current customer invoices and payments, per reference.

    The three are loaded separately, so a document can lack a ledger entry or vice versa. Payments are
    negated, as in the ledger. All rows without a reference are aggregated into one row.
    """
    source = open_source(spark, source)
    signed_amount = F.when(
        F.col(KIND) == CUSTOMER_RECEIPT.kind, -gross_amount()
    ).otherwise(gross_amount())
    is_ledger_entry = F.col(KIND) == SALES_LEDGER.kind
    documents_df = read_current_finance_docs(source, [CREDIT_INVOICE, CUSTOMER_RECEIPT])
    status_sql = """CASE WHEN ref_no IS NULL THEN 'no_reference' WHEN entry_count = 0 THEN 'not_posted'
        WHEN document_count = 0 THEN 'no_document' WHEN difference != 0 THEN 'differs' ELSE 'agrees' END"""
    return (
        union_all([documents_df, source.read("finance_docs", SALES_LEDGER.kind)])
        .select(
            trimmed_or_null("ref_no").alias("ref_no"),
            is_ledger_entry.alias("is_entry"),
            signed_amount.alias("amount"),
        )
        .groupBy("ref_no")
        .agg(
            F.expr("count_if(NOT is_entry) AS document_count"),
            F.expr("count_if(is_entry) AS entry_count"),
            total("amount", where="NOT is_entry").alias("document_amt"),
            total("amount", where="is_entry").alias("ledger_amt"),
        )
        .withColumn("difference", as_total("ledger_amt - document_amt"))
        .withColumn("status", F.expr(status_sql))
    )
