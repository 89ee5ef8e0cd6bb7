"""Validate approximate aggregates against exact results, and forecasts against held-out documents."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from statistics import mean

import pyarrow.parquet as pq
import pytest

from cargomirror import open_source
from cargomirror.audits.estimates import (
    approx_cost_quantiles,
    approx_heavy_keys,
    approx_key_counts,
)
from cargomirror.forecasts.durations import predict_days_to_pay, predict_sea_transit
from cargomirror.plans.shipments import get_import_bills_with_transit_days
from tests.helpers import to_multiset, make_documents, values
from tests.samples import write_tables

BUSINESS_KEYS = {
    "air_waybills": "job_no",
    "sea_bills": "job_no",
    "customs_approvals": "booking_no",
    "finance_docs": "ref_no",
}
BEFORE = datetime(2024, 1, 10)
AFTER = datetime(2024, 7, 1)


@pytest.fixture(params=["realistic", "awkward", "empty"])
def folder(request, data_dir, awkward_dir, empty_dir):
    return {
        "realistic": str(data_dir / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def read_columns(folder, table, *columns):
    arrow_table = pq.read_table(f"{folder}/{table}.parquet")
    return zip(
        *[
            (
                arrow_table[name].to_pylist()
                if name in arrow_table.column_names
                else [None] * len(arrow_table)
            )
            for name in columns
        ]
    )


def test_key_counts_are_within_five_percent(spark, folder):
    keys_by_group = defaultdict(list)
    for table, column in BUSINESS_KEYS.items():
        for kind, key in read_columns(folder, table, "doc_kind", column):
            if kind != "unknown" and (kind or key is not None):
                keys_by_group[kind or "customs"].append(key)
    actual_rows = approx_key_counts(spark, folder).collect()
    assert {row.load_group: row.row_count for row in actual_rows} == {
        group: len(keys) for group, keys in keys_by_group.items()
    }
    for row in actual_rows:
        assert row.distinct_keys == pytest.approx(
            len(set(keys_by_group[row.load_group]) - {None}), rel=0.05, abs=2
        )


def check_quantiles(spark, folder):
    amounts_by_item = defaultdict(list)
    for item, amount in read_columns(folder, "job_cost_lines", "item_code", "cost_amt"):
        if amount is not None:
            amounts_by_item[item if item and item.strip(" ") else None].append(amount)
    actual_rows = approx_cost_quantiles(spark, folder).collect()
    assert {row.item_code: row.line_count for row in actual_rows} == {
        item: len(amounts) for item, amounts in amounts_by_item.items()
    }
    for item, count, *estimates in actual_rows:
        sorted_amounts = sorted(amounts_by_item[item])
        tolerance = 0.01 * count + 1
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(sorted_amounts, estimate) + 1
            max_rank = bisect_right(sorted_amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_quantiles_are_input_values_within_rank_tolerance(spark, folder):
    check_quantiles(spark, folder)


def test_quantiles_preserve_decimals_beyond_double_precision(spark, tmp_path):
    amounts = [
        "123456789012345.6789",
        "999999999999999.9999",
        "-999999999999999.9999",
        "1.0001",
    ]
    lines = make_documents(
        None, "item_code cost_amt", *[(amount, Decimal(amount)) for amount in amounts]
    )
    check_quantiles(spark, write_tables(tmp_path, job_cost_lines=lines))


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, folder):
    actual_rows = approx_heavy_keys(spark, folder).collect()
    for column in ("job_no", "customer_name"):
        exact_counts = Counter(
            (value or "").rstrip(" ")
            for (value,) in read_columns(folder, "job_cost_lines", column)
        )
        total_lines = exact_counts.total()
        del exact_counts[""]
        heavy_hitters = {
            row.key_value: row for row in actual_rows if row.key_column == column
        }
        assert {
            value
            for value, count in exact_counts.items()
            if count >= 0.01 * total_lines
        } <= heavy_hitters.keys()
        for value, row in heavy_hitters.items():
            assert exact_counts[value] >= 0.005 * total_lines
            assert abs(row.approx_lines - exact_counts[value]) <= 0.005 * total_lines
            assert row.total_lines == total_lines


def known_transit_days(spark, folder) -> list[int]:
    bills_df = (
        get_import_bills_with_transit_days(open_source(spark, folder))
        .select("etd_date", "transit_days")
        .dropna()
    )
    return [days for etd, days in bills_df.collect() if etd < AFTER]


def known_days_to_pay(spark, folder) -> list[int]:
    training_source = open_source(spark, folder).posted(before=AFTER)
    invoices_df = predict_days_to_pay(
        spark, training_source, as_of=datetime(2000, 1, 1)
    )
    return values(invoices_df.dropna(subset="actual_days"), "actual_days")


@pytest.mark.parametrize(
    ("forecast", "training_days", "bound"),
    [
        (predict_sea_transit, known_transit_days, 0.5),
        (predict_days_to_pay, known_days_to_pay, 0.8),
    ],
)
def test_forecast_beats_mean_baseline_on_held_out_documents(
    spark, data_dir, forecast, training_days, bound
):
    rows = [
        row
        for row in forecast(spark, str(data_dir / "sf0.1")).collect()
        if row.actual_days is not None
    ]
    baseline_days = mean(training_days(spark, str(data_dir / "sf0.1")))
    mae = mean(abs(row.actual_days - row.predicted_days) for row in rows)
    assert len(rows) >= 500
    assert mae <= bound * mean(abs(row.actual_days - baseline_days) for row in rows)


@pytest.mark.parametrize("forecast", [predict_sea_transit, predict_days_to_pay])
def test_forecast_returns_one_finite_non_negative_prediction_per_document(
    spark, awkward, forecast
):
    rows = forecast(spark, awkward).collect()
    assert len(rows) == len({row.trx_no for row in rows}) > 0
    assert all(
        math.isfinite(row.predicted_days) and row.predicted_days >= 0 for row in rows
    )


def test_transit_forecast_has_no_target_leakage(spark, source_of):
    def run_forecast(*bills):
        rows = [
            (n, f"J{n}", port, etd, etd + timedelta(days))
            for n, (port, etd, days) in enumerate(bills)
        ]
        columns = "trx_no job_no port_of_loading_name etd_date eta_date"
        return to_multiset(
            predict_sea_transit(
                spark, source_of(sea_bills=make_documents("sea_import", columns, *rows))
            )
        )

    held_out_bills = [("Near", AFTER, 90), ("Unseen", AFTER, -1)]
    assert run_forecast(*held_out_bills, ("Near", BEFORE, 7)) == to_multiset(
        [(0, 90, 7.0), (1, None, 7.0)]
    )
    assert run_forecast(*held_out_bills) == to_multiset(
        [(0, 90, None), (1, None, None)]
    )


def test_payment_forecast_ignores_payments_after_cutoff(spark, source_of):
    invoices = [
        (1, "paid early", BEFORE),
        (2, "paid late", BEFORE),
        (3, "new", AFTER),
        (4, "paid early", AFTER),
    ]
    payments = [(1, BEFORE + timedelta(30)), (2, AFTER), (3, AFTER + timedelta(2))]
    source = source_of(
        finance_docs=make_documents(
            "credit_invoice", "trx_no ref_no posted_at", *invoices
        ),
        finance_lines=make_documents(
            "customer_receipt", "paid_invoice_trx_no posted_at", *payments
        ),
    )
    assert to_multiset(predict_days_to_pay(spark, source)) == to_multiset(
        [(3, 2, 30.0)]
    )
