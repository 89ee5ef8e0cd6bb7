"""Invoice, payment and ledger queries shared by audits and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargomirror.functions.amounts import as_total, in_cents, total
from cargomirror.operators.joins import children_of
from cargomirror.operators.versions import keep_last
from cargomirror.plans.documents import read_current_headers, read_headers
from cargomirror.plans.groups import (
    CREDIT_INVOICE,
    CUSTOMER_RECEIPT,
    INVOICES_AND_RECEIPTS,
)
from cargomirror.plans.spec import LoadGroup
from cargomirror.plans.stacked import case_when, filter_by_doc_kind
from cargomirror.sources import Source
from cargomirror.sources.schemas import CURSOR, KIND, POSTED_AT

# Gross amount column for each kind of finance document.
GROSS_AMOUNT_COLUMNS = {
    "vendor_invoice": "invoice_and_vat_local_amt",
    "credit_invoice": "invoice_and_vat_local_amt",
    "customer_receipt": "receipt_local_amt",
    "sales_ledger": "local_amt",
}


def gross_amount() -> Column:
    """Return the gross amount in cents for any kind of finance document."""
    return case_when(
        KIND, {kind: in_cents(column) for kind, column in GROSS_AMOUNT_COLUMNS.items()}
    )


def read_current_finance_docs(source: Source, groups: Sequence[LoadGroup]) -> DataFrame:
    """Return the ``read_current_headers`` rows for several invoice or receipt groups in a single scan."""
    return keep_last(
        filter_by_doc_kind(source.read("finance_docs"), groups),
        [KIND, "ref_no"],
        [CURSOR],
    )


def read_line_amounts(source: Source) -> DataFrame:
    """Read invoice and receipt lines with their local-currency ``amount`` in cents."""
    amount = in_cents(
        f"IF({KIND} = '{CUSTOMER_RECEIPT.kind}', receipt_local_amt, local_amt)"
    )
    lines_df = filter_by_doc_kind(source.read("finance_lines"), INVOICES_AND_RECEIPTS)
    return lines_df.select(KIND, CURSOR, POSTED_AT, amount.alias("amount"))


def get_invoices_with_payments(source: Source) -> DataFrame:
    """Return one row per customer invoice with its current version, first issue time and payment totals.

    A payment may reference any version of the invoice, but counts only if its receipt is current.
    """
    receipt_lines_df = source.read("finance_lines", CUSTOMER_RECEIPT.kind)
    payments_df = (
        children_of(
            receipt_lines_df,
            read_current_headers(source, CUSTOMER_RECEIPT),
            CURSOR,
            unique_parents=True,
        )
        .groupBy(F.col("paid_invoice_trx_no").alias(CURSOR))
        .agg(
            F.count("*").alias("payments"),
            F.sum(in_cents("receipt_local_amt")).alias("paid"),
        )
    )
    return (
        read_headers(source, CREDIT_INVOICE)
        .join(payments_df, CURSOR, "left")
        .groupBy("ref_no")
        .agg(
            F.max(CURSOR).alias(CURSOR),
            F.max_by("customer_name", CURSOR).alias("customer_name"),
            F.min(POSTED_AT).alias("issued_at"),
            F.max_by(in_cents("invoice_and_vat_local_amt"), CURSOR).alias(
                "invoiced_amt"
            ),
            F.zeroifnull(F.sum("payments")).alias("payment_count"),
            total("paid").alias("paid_amt"),
        )
        .withColumns(
            {
                "invoiced_amt": as_total("invoiced_amt"),
                "open_amt": as_total("invoiced_amt - paid_amt"),
            }
        )
    )
