"""Edge case tests for audits and reports, with manually calculated expected results."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from cargomirror.audits.backlog import next_batch_slots, next_job_page
from cargomirror.audits.duplicates import superseded_documents
from cargomirror.audits.profile import cleansing_profile
from cargomirror.audits.reconciliation import finance_control_totals
from cargomirror.reports.receivables import (
    invoice_adjustment_chains,
    invoice_settlement,
    receivables_aging,
)
from cargomirror.reports.shipments import consolidation_groups, sea_transit_times
from tests.helpers import to_multiset, make_documents
from tests.samples import OVERSIZED_AMOUNT

NOON = datetime(2024, 12, 31, 12)


def test_profile_counts_oversized_amounts_instead_of_failing(spark, source_of):
    amounts = [
        None,
        Decimal("1.5"),
        Decimal("1.005"),
        -OVERSIZED_AMOUNT,
        Decimal(10**11),
        OVERSIZED_AMOUNT - Decimal("0.0001"),
    ]
    source = source_of(job_cost_lines=make_documents(None, "cost_amt", *zip(amounts)))
    profile_df = cleansing_profile(spark, source).filter("column_name = 'cost_amt'")
    assert to_multiset(profile_df) == to_multiset(
        [("job_cost_lines", "all", "cost_amt", 6, 1, 0, 3, 2)]
    )


def test_latest_record_by_job_no_can_be_superseded_by_awb_no(spark, source_of):
    waybills = make_documents(
        "air_export",
        "trx_no job_no awb_no",
        (1, "J1", "X"),
        (2, "J1", "A"),
        (3, "J2", "A"),
    )
    superseded_df = superseded_documents(spark, source_of(air_waybills=waybills)).drop(
        "load_group"
    )
    assert to_multiset(superseded_df) == to_multiset(
        [(1, "job_no", 2), (2, "awb_no", 3)]
    )


def test_header_slots_are_truncated_at_batch_size(spark, source_of):
    source = source_of(
        air_waybills=make_documents(
            "air_export", "trx_no awb_no", (1, "unmatched"), (2, "A"), (3, "B")
        ),
        air_cost_sheets=make_documents(None, "awb_no", ("A",), ("A ",), ("A",)),
    )
    slots_df = next_batch_slots(
        spark, source, as_of=date(2020, 1, 1), batch_sizes={"air_export": 3}
    )
    assert to_multiset(slots_df.select("slot", "trx_no")) == to_multiset(
        [(1, 1), (2, 2), (3, 2)]
    )


def test_page_skips_deleted_rows_and_padded_variants_of_skipped_job_numbers(
    spark, source_of
):
    jobs = [
        ("A", "DEL"),
        ("B", "USE"),
        ("B ", "USE"),
        ("C", "USE"),
        ("D", "USE"),
        ("E", "USE"),
        (None, "USE"),
    ]
    source = source_of(
        freight_jobs=make_documents(None, "job_no status_code", *jobs),
        job_totals=make_documents(None, "job_no", ("C",), ("C",)),
    )
    assert to_multiset(next_job_page(spark, source, size=3, offset=2)) == to_multiset(
        [(1, "C"), (2, "C"), (3, "D")]
    )


def test_control_totals_fully_reconcile(spark, source_of):
    rows = [(1, "A", Decimal("10.0049")), (2, "A", Decimal("20.005")), (3, None, None)]
    source = source_of(
        finance_docs=make_documents(
            "customer_receipt", "trx_no ref_no receipt_local_amt", *rows
        )
    )
    totals_df = finance_control_totals(spark, source).drop("doc_kind", "posted_month")
    assert to_multiset(totals_df) == to_multiset(
        [
            (
                3,
                Decimal("30.0099"),
                Decimal("10.0049"),
                2,
                Decimal("20.01"),
                Decimal("-0.005"),
            )
        ]
    )


def test_current_receipts_apply_to_any_invoice_version(spark, source_of):
    invoices = make_documents(
        "credit_invoice",
        "trx_no ref_no invoice_and_vat_local_amt",
        (1, "I", 90),
        (2, "I", 100),
    )
    payments = [(1, 1, 999), (2, 1, 30), (2, 2, 70), (2, 7, 5)]
    source = source_of(
        finance_docs=invoices
        + make_documents("customer_receipt", "trx_no ref_no", (1, "R"), (2, "R")),
        finance_lines=make_documents(
            "customer_receipt",
            "trx_no paid_invoice_trx_no receipt_local_amt",
            *payments,
        ),
    )
    assert to_multiset(invoice_settlement(spark, source)) == to_multiset(
        [(2, "I", 100, 2, 100, 0, "settled")]
    )


def test_aging_bucket_bounds_are_inclusive(spark, source_of):
    rows = [
        (n, str(n), NOON - timedelta(age_days), 10**n)
        for n, age_days in enumerate([0, 30, 31, 60, 61, 90, 91])
    ]
    invoices = make_documents(
        "credit_invoice", "trx_no ref_no posted_at invoice_and_vat_local_amt", *rows
    )
    aging_df = receivables_aging(spark, source_of(finance_docs=invoices))
    assert to_multiset(aging_df) == to_multiset(
        [(None, 7, 1_111_111, 11, 1_100, 110_000, 1_000_000)]
    )


def test_transit_percentiles_are_not_interpolated(spark, source_of):
    rows = [
        (days, str(days), NOON, NOON + timedelta(days))
        for days in (-1, *range(1, 10), 55)
    ]
    source = source_of(
        sea_bills=make_documents("sea_import", "trx_no job_no etd_date eta_date", *rows)
    )
    assert to_multiset(sea_transit_times(spark, source)) == to_multiset(
        [(None, None, 10, 1, 5, 9, 55, 10.0)]
    )


def test_chains_end_at_unknown_invoices_and_cycles_have_no_root(spark, source_of):
    rows = [
        (1, "A", "gone", 100),
        (2, "B ", "A ", -10),
        (3, "C", "B", 1),
        (4, "X", "X", 5),
        (5, "Y", "X", 5),
    ]
    columns = "trx_no invoice_no apply_to_invoice invoice_and_vat_local_amt"
    chains_df = invoice_adjustment_chains(
        spark, source_of(finance_docs=make_documents("credit_invoice", columns, *rows))
    )
    assert to_multiset(chains_df.drop("trx_no")) == to_multiset(
        [
            ("A", "A", 0, 91),
            ("B", "A", 1, 91),
            ("C", "A", 2, 91),
            ("X", None, None, None),
            ("Y", None, None, None),
        ]
    )


def test_document_numbers_link_jobs_only_within_same_column(spark, source_of):
    waybills = [
        (1, "J3", "N1", "-"),
        (2, "J2", "N1 ", None),
        (3, "J4", None, "N1"),
        (4, "J5", None, "-"),
    ]
    source = source_of(
        air_waybills=make_documents(
            "air_export", "trx_no job_no awb_no mawb_no", *waybills
        ),
        sea_bills=make_documents(
            "sea_import",
            "trx_no job_no obl_no",
            (1, "J3 ", "N2"),
            (2, "J1", "N2"),
            (3, "?", "N2"),
        ),
    )
    assert to_multiset(consolidation_groups(spark, source)) == to_multiset(
        [
            ("J1", "J1", 3),
            ("J2", "J1", 3),
            ("J3", "J1", 3),
            ("J4", "J4", 1),
            ("J5", "J5", 1),
        ]
    )
