"""Tests for incremental loads: resuming, batch limits, failures and restarts."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from cargomirror import load_group, replicate
from cargomirror.audits.drift import replica_drift
from cargomirror.loads.catch_up import backfill_nightly, catch_up, catch_up_jobs
from cargomirror.loads.copying import copy_group
from cargomirror.loads.limited import drain_export_bills, drain_jobs
from cargomirror.loads.merge import current_invoice_table, merge_invoices
from cargomirror.loads.recovery import recover_missed
from cargomirror.loads.tables import credit_invoice
from cargomirror.plans.groups import (
    AIR_EXPORT,
    ALL_GROUPS,
    CREDIT_INVOICE,
    CUSTOMER_RECEIPT,
    CUSTOMS,
    JOBS,
    SALES_LEDGER,
    SEA_EXPORT,
    SEA_IMPORT,
    VENDOR_INVOICE,
)
from cargomirror.plans.spec import LoadGroup, TableLayout
from cargomirror.sinks import LinesMismatchError, open_replica
from cargomirror.sources import ParquetSource
from tests.helpers import to_multiset, make_documents, get_file_mtimes, values
from tests.samples import OVERSIZED_AMOUNT, PLACEHOLDER_TIMESTAMP, write_table


def make_invoices(*rows):
    return make_documents("credit_invoice", "trx_no ref_no", *rows)


def make_invoice_lines(*rows):
    return make_documents("credit_invoice", "trx_no local_amt", *rows)


def read_replica_contents(replica, group):
    return [to_multiset(replica.read(target)) for target in group.targets]


def test_replica_schemas_have_expected_column_counts():
    column_counts = [
        len(target.schema) for group in ALL_GROUPS for target in group.targets
    ]
    assert column_counts == [14, 9, 31, 8, 17, 33, 7, 30, 6, 6, 22, 10, 24, 8, 12, 7, 6]


def test_rerun_does_not_modify_files(awkward, replica):
    groups = [JOBS, VENDOR_INVOICE]
    replicate(awkward.spark, awkward, replica, groups=groups)
    mtimes_before = get_file_mtimes(replica.root.uri)
    report_df = replicate(awkward.spark, awkward, replica, groups=groups)
    assert {(row.rows_written, row.status) for row in report_df.collect()} == {
        (0, "no_new_rows")
    }
    assert get_file_mtimes(replica.root.uri) == mtimes_before


def test_headers_without_lines_do_not_write_detail_table(source_of, replica):
    load_group(source_of(finance_docs=make_invoices((1, "A"))), replica, CREDIT_INVOICE)
    assert [
        path.name for path in Path(replica.root.uri).glob("*/*/*") if path.is_dir()
    ] == ["credit_invoice"]


def test_deduplication_is_local_to_a_batch(source_of, replica):
    source = source_of(finance_docs=make_invoices((-1, "A"), (0, "A"), (1, "A")))
    rows_written = [
        load_group(source, replica, CREDIT_INVOICE, batch_size=2)["credit_invoice"]
        for _ in range(3)
    ]
    assert rows_written == [1, 1, 0]
    assert values(replica.read(CREDIT_INVOICE.header), "trx_no") == [0, 1]


def test_cursors_support_full_64_bit_range(source_of, replica):
    bounds = [-(2**63), 2**63 - 1]
    source = source_of(
        finance_docs=make_invoices(*zip(bounds, "AB")),
        finance_lines=make_invoice_lines(*zip(bounds, (1, 2))),
    )
    for _ in range(3):
        load_group(source, replica, CREDIT_INVOICE, batch_size=1)
    assert values(replica.read(CREDIT_INVOICE.detail), "trx_no") == bounds


def test_lookup_matches_count_toward_batch_size(source_of, replica):
    source = source_of(
        air_waybills=make_documents(
            "air_export", "trx_no job_no awb_no", (1, "J1", "A"), (2, "J2", "B")
        ),
        air_cost_sheets=make_documents(
            None, "awb_no flight_no", ("A", "F3"), ("A ", "F1"), ("A", "F2")
        ),
    )
    for expected in ([(1, "F2", 0)], [(1, "F2", 0), (2, None, 0)]):
        load_group(source, replica, AIR_EXPORT, batch_size=2)
        assert to_multiset(
            replica.read(AIR_EXPORT.header).select("trx_no", "flight_no", "k_net_amt")
        ) == to_multiset(expected)


def test_limited_job_loads_write_whole_jobs_with_consecutive_ids(source_of, replica):
    jobs = [
        ("A", "DEL"),
        ("B", "USE"),
        ("B ", "USE"),
        ("C", "USE"),
        ("D", None),
        ("E", ""),
        (None, "USE"),
    ]
    source = source_of(
        freight_jobs=make_documents(None, "job_no status_code", *jobs),
        job_totals=make_documents(None, "job_no total_cbm", ("C", 2), ("C ", 1)),
        job_cost_lines=make_documents(None, "job_no", ("B",), ("C",), ("E ",)),
    )
    rows_written = [
        tuple(load_group(source, replica, JOBS, batch_size=1, job_offset=2).values())
        for _ in range(3)
    ]
    assert rows_written == [(2, 1), (1, 1), (0, 0)]
    stored_df = replica.read(JOBS.header)
    assert to_multiset(stored_df.select("id", "job_no", "total_cbm")) == to_multiset(
        [(1, "C", 1), (2, "C", 2), (3, "E", 0)]
    )
    assert set(
        to_multiset(stored_df.select("job_type", "job_date", "create_date_time"))
    ) == {("", PLACEHOLDER_TIMESTAMP, None)}


def test_line_failure_commits_no_headers_and_rerun_loads_once(source_of, replica):
    headers = make_invoices((1, "A"), (2, "B"))
    invalid_source = source_of(
        finance_docs=headers,
        finance_lines=make_invoice_lines((1, 1), (2, OVERSIZED_AMOUNT)),
    )
    with pytest.raises(PySparkException, match="does not fit"):
        load_group(invalid_source, replica, CREDIT_INVOICE)
    assert get_file_mtimes(replica.root.uri) == {}

    valid_source = source_of(
        finance_docs=headers, finance_lines=make_invoice_lines((1, 1), (2, 2))
    )
    assert load_group(valid_source, replica, CREDIT_INVOICE) == {
        "credit_invoice": 2,
        "credit_invoice_detail": 2,
    }


def test_one_failing_group_does_not_stop_the_others(spark, source_of, replica):
    approvals = make_documents(None, "trx_no booking_no", (1, "B"))

    def run_replication(amount):
        ledger = make_documents("sales_ledger", "trx_no local_amt", (1, amount))
        source = source_of(customs_approvals=approvals, finance_docs=ledger)
        return replicate(
            spark, source, replica, groups=[SALES_LEDGER, CUSTOMS], concurrency=1
        )

    with pytest.raises(PySparkException, match="does not fit"):
        run_replication(OVERSIZED_AMOUNT)
    assert to_multiset(run_replication(Decimal(1))) == to_multiset(
        [("sales_ledger", 1, "loaded"), ("customs_privilege", 0, "no_new_rows")]
    )


@pytest.mark.parametrize(
    ("sizes", "message"),
    [({"customs": 0}, "at least 1"), ({"custom": 5}, "unknown groups")],
)
def test_rejects_invalid_batch_sizes(awkward, replica, sizes, message):
    with pytest.raises(ValueError, match=message):
        replicate(awkward.spark, awkward, replica, sizes, groups=[CUSTOMS])


def test_replicates_custom_load_group(spark, source_of, replica):
    layout = TableLayout("refunds", ("trx_no", "cheque_no", "local_amt"))
    refund_group = LoadGroup(
        "refund", "finance_docs", layout, version_keys=("cheque_no",)
    )
    source = source_of(
        finance_docs=make_documents(
            "refund", "trx_no cheque_no", (1, " "), (2, None), (3, "C")
        )
    )
    report_df = replicate(spark, source, replica, {"refund": 2}, groups=[refund_group])
    assert to_multiset(report_df) == to_multiset([("refunds", 1, "loaded")])
    assert to_multiset(replica.read(refund_group.header)) == to_multiset([(2, None, 0)])


@pytest.mark.parametrize("with_lines", [False, True])
def test_replica_rejects_mixing_loads_with_and_without_lines(
    spark, awkward, replica, with_lines
):
    for _ in range(2):
        credit_invoice(
            spark, awkward, replica=replica, batch_size=30, with_lines=with_lines
        )
    assert replica.read(CREDIT_INVOICE.detail).isEmpty() != with_lines
    replica_copy = open_replica(spark)
    mtimes_before = get_file_mtimes(replica.root.uri)
    copy_group(replica, replica_copy, CREDIT_INVOICE)
    for target_replica in (replica, replica_copy):
        with pytest.raises(LinesMismatchError):
            load_group(
                awkward,
                target_replica,
                CREDIT_INVOICE.without_lines() if with_lines else CREDIT_INVOICE,
            )
    assert get_file_mtimes(replica.root.uri) == mtimes_before


@pytest.mark.parametrize(
    "group",
    [SEA_IMPORT, VENDOR_INVOICE, CREDIT_INVOICE, CUSTOMER_RECEIPT],
    ids=lambda g: g.name,
)
def test_lines_are_globally_sorted_and_hot_key_spans_multiple_files(
    spark, source_of, replica, tmp_path, set_conf, group
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.files.maxPartitionBytes": "1m",
        }
    )
    lines = make_documents(
        group.kind, "trx_no", *[(cursor,) for cursor in [*range(100), *[40] * 100]]
    )
    for file_no in range(8):
        write_table(
            tmp_path / f"{group.lines.table}.parquet" / f"{file_no}.parquet",
            group.lines.table,
            lines,
        )
    headers = make_documents(
        group.kind,
        f"trx_no {group.version_keys[0]}",
        *[(n, str(n)) for n in range(100)],
    )
    lines_df = ParquetSource(spark, str(tmp_path)).read(group.lines.table)
    load_group(
        source_of(**{group.table: headers}).replacing(group.lines.table, lines_df),
        replica,
        group,
    )

    files = sorted(Path(replica.root.uri).glob(f"*/*/{group.detail.name}/*.parquet"))
    cursors_per_file = [
        pq.ParquetFile(file).read()["trx_no"].to_pylist() for file in files
    ]
    assert (
        all(a <= b for a, b in pairwise(sum(cursors_per_file, [])))
        and sum(map(len, cursors_per_file)) == 1_600
    )
    assert sum(40 in file_cursors for file_cursors in cursors_per_file) > 2


@pytest.mark.parametrize("single_runs", [0, 1, 4])
def test_bill_truncated_by_batch_limit_keeps_last_booking_in_batch(
    spark, source_of, single_runs
):
    bills = [
        (1, "J1", "A", None),
        (2, "J2", "B", "K"),
        (3, "J3", "A ", "K"),
        (4, "J4", "C", None),
    ]
    source = source_of(
        sea_bills=make_documents(
            "sea_export", "trx_no job_no bl_no booking_no", *bills
        ),
        sea_bookings=make_documents(
            None, "booking_no booking_seq_no", ("K", "3"), ("K ", "1"), ("K", "2")
        ),
        cargo_lines=make_documents("sea_export", "bl_no", ("A",), ("A",), ("B ",)),
    )
    result_df = drain_export_bills(spark, source, batch_size=3, single_runs=single_runs)
    assert to_multiset(
        result_df.select("batch_no", "trx_no", "booking_seq_no", "line_count")
    ) == to_multiset([(1, 1, None, 2), (1, 2, "2", 1), (2, 3, "3", 2), (3, 4, None, 0)])


@pytest.mark.parametrize("single_runs", [0, 4])
def test_job_truncated_by_batch_limit_drops_remaining_rows(
    spark, source_of, replica, single_runs
):
    # A tab sorts before a space, so a different job falls between the unpadded and space-padded variants of C and D.
    job_numbers = ["A", "B", "C", "C\t", "C ", "D", "D\t", "D "]
    source = source_of(
        freight_jobs=make_documents(
            None, "job_no status_code", *[(job_no, "USE") for job_no in job_numbers]
        ),
        job_totals=make_documents(
            None,
            "job_no total_cbm",
            ("B", 3),
            ("B ", 1),
            ("B", 2),
            ("D\t", 1),
            ("D\t", 2),
        ),
        job_cost_lines=make_documents(None, "job_no", ("B",), ("B ",), ("C",)),
    )
    result_df = drain_jobs(
        spark, source, replica, batch_size=3, job_offset=0, single_runs=single_runs
    )
    expected_batches = [
        [("A", 0, 0), ("B", 1, 2), ("B", 2, 2)],
        [("C", 0, 1), ("C\t", 0, 0), ("C ", 0, 1)],
    ]
    expected_batches.append([("D", 0, 0), ("D\t", 1, 0), ("D\t", 2, 0)])
    assert to_multiset(
        result_df.select("batch_no", "id", "job_no", "total_cbm", "line_count")
    ) == to_multiset(
        (batch_idx + 1, 3 * batch_idx + row_idx + 1, *row)
        for batch_idx, rows in enumerate(expected_batches)
        for row_idx, row in enumerate(rows)
    )
    assert catch_up_jobs(source, replica, 3, job_offset=0) == {
        "job_master": 0,
        "job_costing": 0,
    }


@pytest.mark.parametrize(
    "group",
    [AIR_EXPORT, SEA_EXPORT, SEA_IMPORT, VENDOR_INVOICE],
    ids=lambda group: group.name,
)
def test_catch_up_equals_repeated_runs(awkward, replica, group):
    incremental_replica = open_replica(awkward.spark)
    while any(load_group(awkward, incremental_replica, group, batch_size=47).values()):
        pass
    load_group(awkward, replica, group, batch_size=47)
    replay = catch_up(awkward, replica, group, batch_size=47)
    assert (
        max(values(replay.survivors, "batch_no"))
        == incremental_replica.last_commit(group.header) - 1
        > 1
    )
    assert read_replica_contents(replica, group) == read_replica_contents(
        incremental_replica, group
    )


def test_backfill_equals_nightly_runs(spark, source_of, replica):
    waybills = [
        (1, 1, "J1", "A"),
        (4, 1, "J1", "A"),
        (3, 2, "J3", "L"),
        (5, 2, "J2", "A "),
        (6, 2, "J4", "A"),
    ]
    source = source_of(
        air_waybills=make_documents(
            "air_export",
            "trx_no posted_at job_no awb_no",
            *[
                (cursor, datetime(2024, 3, day, 23, 59), job, awb)
                for cursor, day, job, awb in waybills
            ],
        ),
        cargo_lines=make_documents("air_export", "awb_no", ("A",), ("L",)),
    )
    nightly_replica = open_replica(spark)
    for day in (2, 3):
        load_group(
            source.posted(before=date(2024, 3, day)), nightly_replica, AIR_EXPORT
        )
    assert backfill_nightly(source, replica, AIR_EXPORT).written == {
        "air_export_awb": 3,
        "air_export_dimension": 2,
    }
    assert read_replica_contents(replica, AIR_EXPORT) == read_replica_contents(
        nightly_replica, AIR_EXPORT
    )
    assert not any(backfill_nightly(source, replica, AIR_EXPORT).written.values())


@pytest.mark.parametrize(
    "group", [AIR_EXPORT, CREDIT_INVOICE], ids=lambda group: group.name
)
def test_backfill_skips_same_late_arriving_lines_as_nightly_runs(
    spark, source_of, replica, group
):
    def make_posted_documents(columns, *rows):
        timestamped_rows = [(datetime(2024, 3, day, 23), *rest) for day, *rest in rows]
        return make_documents(group.kind, f"posted_at {columns}", *timestamped_rows)

    version_key = group.version_keys[-1]
    parent_key = group.lines.parent
    lines = [
        (day, cursor if parent_key == "trx_no" else "A")
        for day in (1, 2, 3)
        for cursor in (1, 2)
    ]
    source = source_of(
        **{
            group.table: make_posted_documents(
                f"trx_no {version_key}", (1, 1, "A"), (2, 2, "A")
            ),
            group.lines.table: make_posted_documents(parent_key, *lines),
        }
    )
    nightly_replica = open_replica(spark)
    for day in (2, 3, 4):
        load_group(source.posted(before=date(2024, 3, day)), nightly_replica, group)
    assert backfill_nightly(source, replica, group).written[group.detail.name] == (
        3 if parent_key == "trx_no" else 6
    )
    assert read_replica_contents(replica, group) == read_replica_contents(
        nightly_replica, group
    )


def test_recovery_loads_late_current_documents_without_changing_watermark(
    source_of, replica
):
    lines = make_invoice_lines(*[(cursor, 1) for cursor in range(1, 8)])
    source = source_of(
        finance_docs=make_invoices(
            (1, "A"),
            (2, "late"),
            (3, "A"),
            (4, "saved again"),
            (5, "A"),
            (6, "saved again"),
        ),
        finance_lines=lines,
    )
    assert not any(recover_missed(source, replica, CREDIT_INVOICE).values())
    load_group(
        source_of(finance_docs=make_invoices((1, "A"), (5, "A")), finance_lines=lines),
        replica,
        CREDIT_INVOICE,
    )
    assert [
        tuple(recover_missed(source, replica, CREDIT_INVOICE).values())
        for _ in range(2)
    ] == [(1, 1), (0, 0)]
    load_group(source, replica, CREDIT_INVOICE)
    assert [
        values(replica.read(target), "trx_no") for target in CREDIT_INVOICE.targets
    ] == [[2, 5, 6]] * 2


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_merge_upserts_latest_invoice_with_its_lines(
    spark, source_of, tmp_path, snapshot_every
):
    table = current_invoice_table(
        spark, str(tmp_path / "current"), snapshot_every=snapshot_every
    )
    lines_source = source_of(
        finance_lines=make_invoice_lines(
            *[(cursor, 1) for cursor in (1, 2, 3, 4, 5, 5, 7)]
        )
    )
    batches = [
        make_invoices((1, "A"), (3, "B"), (4, None)),
        make_invoices((2, "B"), (5, "A")),
        make_invoices((6, None), (7, "C")),
    ]
    assert [
        merge_invoices(source_of(finance_docs=rows), lines_source, table)
        for rows in batches
    ] == [1, 2, 3]
    assert to_multiset(
        table.read().select("ref_no", "trx_no", "change", "merge_no")
    ) == to_multiset(
        [
            ("B", 3, "inserted", 1),
            ("A", 5, "updated", 2),
            (None, 6, "updated", 3),
            ("C", 7, "inserted", 3),
        ]
    )
    assert values(table.read_lines(), "trx_no") == [3, 5, 5, 7]

    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        merge_invoices(source_of(finance_docs=batches[1]), lines_source, table) is None
    )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_drift_classifies_each_difference_type(source_of, replica):
    def make_approvals_source(*rows):
        return source_of(
            customs_approvals=make_documents(
                None, "trx_no booking_no customs_privilege approve_by", *rows
            )
        )

    load_group(
        make_approvals_source(
            (1, "same", "x", None), (2, "edited", "x", None), (5, "saved", "x", None)
        ),
        replica,
        CUSTOMS,
    )
    current_source = make_approvals_source(
        (1, "same", "x", None),
        (2, "edited", None, "x"),
        (3, "late", "x", None),
        (6, "saved", "x", None),
    )
    assert to_multiset(
        replica_drift(current_source, replica, [CUSTOMS])
    ) == to_multiset([("customs_privilege", 1, 1, 1, 1, 1)])
