"""Accounts receivable reports: customer invoices, payments and outstanding balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.functions.amounts import as_total, in_cents, safe_divide, total
from cargomirror.functions.cleansing import blank_to_null
from cargomirror.functions.dates import known_month
from cargomirror.functions.keys import trimmed_or_null
from cargomirror.operators.filters import filter_not_blank, filter_not_null
from cargomirror.operators.graphs import find_roots
from cargomirror.operators.joins import join_exact
from cargomirror.operators.ordering import get_first_n_per_key, running_total
from cargomirror.operators.versions import keep_last
from cargomirror.plans.documents import read_current_headers, read_headers
from cargomirror.plans.finance import get_invoices_with_payments
from cargomirror.plans.groups import CREDIT_INVOICE, CUSTOMER_RECEIPT, SALES_LEDGER
from cargomirror.scratch import checkpoint_reliably
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR, POSTED_AT

# Maps each aging bucket's output column to its condition on invoice age in days.
_AGING_BUCKETS = {
    "amt_0_30": "age <= 30",
    "amt_31_60": "age BETWEEN 31 AND 60",
    "amt_61_90": "age BETWEEN 61 AND 90",
    "amt_over_90": "age > 90",
}


def top_customers(
    spark: SparkSession, source: Source | str, top: int = 10
) -> DataFrame:
    """Return the ``top`` customers per year by invoiced amount, with their share of the yearly total."""
    customer_totals = (
        filter_not_blank(
            read_current_headers(open_source(spark, source), CREDIT_INVOICE),
            "customer_name",
        )
        .groupBy(
            F.year(POSTED_AT).alias("invoice_year"),
            F.rtrim("customer_name").alias("customer_name"),
        )
        .agg(
            F.count("*").alias("invoice_count"),
            total("invoice_and_vat_local_amt").alias("invoiced_amt"),
        )
    )
    yearly_totals = customer_totals.groupBy("invoice_year").agg(
        F.sum("invoiced_amt").alias("year_amt")
    )
    ranked = get_first_n_per_key(
        customer_totals,
        "invoice_year",
        [F.desc("invoiced_amt"), "customer_name"],
        top,
        "rank",
    )
    # Safe to broadcast: there is only one row per calendar year.
    return ranked.join(F.broadcast(yearly_totals), "invoice_year").select(
        "invoice_year",
        F.expr("CAST(rank AS INT) AS customer_rank"),
        "customer_name",
        "invoice_count",
        "invoiced_amt",
        safe_divide("invoiced_amt", "year_amt").alias("year_share"),
    )


def invoice_settlement(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each customer invoice with its payment totals and status: 'open', 'settled' or 'credit'."""
    return get_invoices_with_payments(open_source(spark, source)).selectExpr(
        CURSOR,
        "ref_no",
        "invoiced_amt",
        "payment_count",
        "paid_amt",
        "open_amt",
        "CASE WHEN open_amt > 0 THEN 'open' WHEN open_amt = 0 THEN 'settled' ELSE 'credit' END AS status",
    )


def receivables_aging(spark: SparkSession, source: Source | str) -> DataFrame:
    """Bucket each customer's open amounts by age, from an invoice's first version to the latest finance posting."""
    source = open_source(spark, source)
    latest_posting = source.read("finance_docs").agg(F.max(POSTED_AT)).scalar()
    return (
        get_invoices_with_payments(source)
        .filter("open_amt > 0")
        .withColumn(
            "age", F.datediff(F.to_date(latest_posting), F.to_date("issued_at"))
        )
        .groupBy(trimmed_or_null("customer_name").alias("customer_name"))
        .agg(
            F.count("*").alias("open_invoices"),
            total("open_amt").alias("open_amt"),
            *[
                total("open_amt", where=condition).alias(bucket)
                for bucket, condition in _AGING_BUCKETS.items()
            ],
        )
    )


def ledger_running_balance(spark: SparkSession, source: Source | str) -> DataFrame:
    """Build customer statements: each ledger entry with the customer's running balance in ``trx_no`` order."""
    entries = read_headers(open_source(spark, source), SALES_LEDGER).select(
        trimmed_or_null("customer_name").alias("customer_name"),
        CURSOR,
        "ref_no",
        in_cents("local_amt").alias("local_amt"),
    )
    statements = running_total(
        entries, "customer_name", [CURSOR], "local_amt", "balance"
    )
    return statements.withColumns(
        {name: as_total(name) for name in ("local_amt", "balance")}
    )


def receipts_by_month(spark: SparkSession, source: Source | str) -> DataFrame:
    """Aggregate receipt count, amount received and distinct payers by month, bank and payment mode."""
    return (
        read_current_headers(open_source(spark, source), CUSTOMER_RECEIPT)
        .groupBy(
            known_month("receipt_date").alias("receipt_month"),
            blank_to_null("bank_code").alias("bank_code"),
            blank_to_null("pay_mode").alias("pay_mode"),
        )
        .agg(
            F.count("*").alias("receipt_count"),
            total("receipt_local_amt").alias("received_amt"),
            F.count_distinct(trimmed_or_null("customer_name")).alias("payer_count"),
        )
    )


def invoice_adjustment_chains(spark: SparkSession, source: Source | str) -> DataFrame:
    """Return each invoice or adjustment note with its root invoice, hop count and chain total.

    Notes that are part of a cycle, or lead into one, have no root.
    """
    versions = filter_not_blank(
        read_headers(open_source(spark, source), CREDIT_INVOICE), "invoice_no"
    ).selectExpr(
        "rtrim(invoice_no) AS node",
        "rtrim(apply_to_invoice) AS parent",
        CURSOR,
        "invoice_and_vat_local_amt AS amount",
    )
    invoices = checkpoint_reliably(keep_last(versions, ["node"], [CURSOR]))
    notes = filter_not_blank(invoices, "parent").join(
        invoices.selectExpr("node AS parent"), "parent", "left_semi"
    )
    note_roots = find_roots(notes.select("node", "parent")).withColumn(
        "is_note", F.lit(True)
    )
    resolved = invoices.join(note_roots, "node", "left").selectExpr(
        "node AS invoice_no",
        CURSOR,
        "IF(is_note, root, node) AS root_invoice_no",
        "CAST(IF(is_note, hops, 0) AS INT) AS hops",
        "amount",
    )
    totals = (
        filter_not_null(resolved, "root_invoice_no")
        .groupBy("root_invoice_no")
        .agg(total("amount").alias("chain_amt"))
    )
    return join_exact(resolved, totals, ["root_invoice_no"], "left").drop("amount")
