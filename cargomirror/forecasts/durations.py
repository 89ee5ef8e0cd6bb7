"""Forecasts of sea transit times and customer days to pay.

Both jobs train only on data known before the ``as_of`` date and predict documents from that date on.
``actual_days`` is returned alongside the prediction, so every run doubles as a holdout evaluation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargomirror.forecasts.effects import MedianEffects
from cargomirror.functions.dates import timestamp_ntz_literal
from cargomirror.plans.documents import read_headers
from cargomirror.plans.groups import CREDIT_INVOICE, CUSTOMER_RECEIPT
from cargomirror.plans.periods import MID_YEAR
from cargomirror.plans.shipments import get_import_bills_with_transit_days
from cargomirror.scratch import checkpoint_reliably
from cargomirror.sources import Source, open_source
from cargomirror.sources.schemas import CURSOR, POSTED_AT


def predict_sea_transit(
    spark: SparkSession, source: Source | str, as_of: date = MID_YEAR
) -> DataFrame:
    """Predict transit days for sea imports departing on or after ``as_of``, using origin, carrier and lane."""
    bills = checkpoint_reliably(
        get_import_bills_with_transit_days(open_source(spark, source)).selectExpr(
            CURSOR,
            "etd_date",
            "transit_days AS actual_days",
            "port_of_loading_name",
            "origin_name",
            "shippingline_code",
            "nullif(trim(port_of_loading_name), '') || ' > ' || nullif(trim(port_of_discharge_name), '') AS lane",
        )
    )
    has_departed = F.col("etd_date") < timestamp_ntz_literal(as_of)
    model = MedianEffects.fit(
        bills.filter(has_departed & F.isnotnull("actual_days")),
        target="actual_days",
        factors=[
            ("port_of_loading_name", "origin_name"),
            ("shippingline_code",),
            ("lane",),
        ],
    )
    return model.predict(bills.filter(~has_departed), "predicted_days").drop("etd_date")


def predict_days_to_pay(
    spark: SparkSession, source: Source | str, as_of: date = MID_YEAR
) -> DataFrame:
    """Predict days to first payment for invoices issued on or after ``as_of``, using customer payment history."""
    source = open_source(spark, source)
    payments = (
        source.read("finance_lines", CUSTOMER_RECEIPT.kind)
        .groupBy(F.col("paid_invoice_trx_no").alias(CURSOR))
        .agg(F.min(POSTED_AT).alias("paid_at"))
    )
    days_to_pay = F.datediff(F.to_date("paid_at"), F.to_date("issued_at"))
    invoices = checkpoint_reliably(
        read_headers(source, CREDIT_INVOICE)
        .join(payments, CURSOR, "left")
        .groupBy("ref_no")
        .agg(
            F.max(CURSOR).alias(CURSOR),
            F.min(POSTED_AT).alias("issued_at"),
            F.min("paid_at").alias("paid_at"),
            F.max_by("billing_party_code", CURSOR).alias("billing_party_code"),
            F.max_by("customer_name", CURSOR).alias("customer_name"),
        )
        .withColumn("actual_days", F.when(days_to_pay >= 0, days_to_pay))
        .drop("ref_no")
    )
    model = MedianEffects.fit(
        invoices.filter(
            (F.col("paid_at") < timestamp_ntz_literal(as_of))
            & F.isnotnull("actual_days")
        ),
        target="actual_days",
        factors=[("billing_party_code", "customer_name")],
    )
    holdout_invoices = invoices.filter(
        F.col("issued_at") >= timestamp_ntz_literal(as_of)
    )
    return model.predict(holdout_invoices, "predicted_days").drop(
        "issued_at", "paid_at"
    )
