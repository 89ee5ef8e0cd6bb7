"""Profit, billing and cost reports for active jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.functions.amounts import as_total, in_cents, safe_divide, total
from cargomirror.functions.cleansing import blank_to_null, null_to_blank
from cargomirror.functions.dates import known_month
from cargomirror.operators.filters import filter_not_null
from cargomirror.operators.joins import children_of
from cargomirror.operators.versions import keep_last
from cargomirror.plans.finance import read_current_finance_docs
from cargomirror.plans.groups import CREDIT_INVOICE, VENDOR_INVOICE
from cargomirror.plans.jobs import read_active_job_rows, get_active_job_numbers
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import KIND


def job_profit_by_month(spark: SparkSession, source: Source | str) -> DataFrame:
    """Aggregate sales, cost, profit and margin by job month and type.

    Duplicate jobs are counted once, under their latest date. If a job has several ``job_totals``
    rows, the highest by sales, then cost, then profit is used.
    """
    source = open_source(spark, source)
    jobs = read_active_job_rows(source).withColumn(
        "job_type", null_to_blank("job_type")
    )
    amount_columns = ["total_sales_amt", "total_cost_amt", "total_profit_amt"]
    totals = filter_not_null(source.read("job_totals"), "job_no").withColumns(
        {"job_no": F.rtrim("job_no")}
        | {name: in_cents(name) for name in amount_columns}
    )
    return (
        keep_last(jobs, ["job_no"], ["job_date", "job_type"])
        .join(keep_last(totals, ["job_no"], amount_columns), "job_no", "left")
        .groupBy(known_month("job_date").alias("job_month"), "job_type")
        .agg(
            F.count("*").alias("job_count"),
            *[
                total(name).alias(name.removeprefix("total_"))
                for name in amount_columns
            ],
        )
        .withColumn("margin", safe_divide("profit_amt", "sales_amt"))
    )


def job_billing_summary(spark: SparkSession, source: Source | str) -> DataFrame:
    """Summarize sales and purchase invoices per active job; ``unbilled`` flags jobs with purchases but no sales."""
    source = open_source(spark, source)
    is_sale = f"{KIND} = '{CREDIT_INVOICE.kind}'"
    billing_totals = (
        read_current_finance_docs(source, [CREDIT_INVOICE, VENDOR_INVOICE])
        .groupBy(F.rtrim("job_no").alias("job_no"))
        .agg(
            F.expr(f"count_if({is_sale}) AS sales"),
            total("invoice_and_vat_local_amt", where=is_sale).alias("sold"),
            F.expr(f"count_if(NOT {is_sale}) AS purchases"),
            total("invoice_and_vat_local_amt", where=f"NOT {is_sale}").alias("bought"),
        )
    )
    return (
        get_active_job_numbers(source)
        .join(billing_totals, "job_no", "left")
        .select(
            "job_no",
            F.zeroifnull("sales").alias("invoice_count"),
            as_total("sold").alias("invoiced_amt"),
            F.zeroifnull("purchases").alias("purchase_count"),
            as_total("bought").alias("purchased_amt"),
        )
        .withColumn("unbilled", F.expr("purchase_count > 0 AND invoice_count = 0"))
    )


def customer_cost_breakdown(spark: SparkSession, source: Source | str) -> DataFrame:
    """Roll up active job costs by customer and charge item; ``grain`` identifies the aggregation level."""
    source = open_source(spark, source)
    return (
        children_of(
            source.read("job_cost_lines"),
            get_active_job_numbers(source),
            "job_no",
            unique_parents=True,
        )
        .withColumns(
            {name: blank_to_null(name) for name in ("customer_name", "item_code")}
        )
        .rollup("customer_name", "item_code")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'item' WHEN 1 THEN 'customer' ELSE 'total' END AS grain"
            ),
            F.count("*").alias("line_count"),
            F.count_distinct(F.rtrim("job_no")).alias("job_count"),
            total("cost_amt").alias("cost_amt"),
        )
        .select(
            "grain", "customer_name", "item_code", "line_count", "job_count", "cost_amt"
        )
    )
