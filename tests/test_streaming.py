"""Tests for streaming queries across file arrivals, restarts and replayed micro-batches."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cargomirror import load_group, open_replica
from cargomirror.definitions import load_sql_definition
from cargomirror.plans.groups import CREDIT_INVOICE, JOBS, SALES_LEDGER
from cargomirror.sources import ParquetSource
from cargomirror.storage import Location
from cargomirror.streaming.loads import (
    stream_available_to_replica,
    stream_group,
    stream_jobs,
    stream_sales_ledger,
)
from cargomirror.streaming.summaries import (
    LATEST_APPROVALS,
    stream_latest_approvals,
    stream_monthly_balances,
    stream_summary,
)
from tests.helpers import (
    to_multiset,
    make_documents,
    get_file_mtimes,
    collect_spark_result,
    collect_duckdb_result,
    values,
)
from tests.samples import make_edge_case_tables, write_table


def write_input_file(
    source_dir: Path, table: str, file_no: int, rows: list[dict]
) -> Path:
    file = source_dir / f"{table}.parquet" / f"{file_no}.parquet"
    write_table(file, table, rows)
    return file


@pytest.fixture
def scattered(tmp_path) -> str:
    """Split each edge case table across three files in no particular order and return the source directory."""
    for table, rows in make_edge_case_tables(seed=2).items():
        for file_no in range(3):
            write_input_file(tmp_path / "source", table, file_no, rows[file_no::3])
    return str(tmp_path / "source")


@pytest.fixture
def crash_after_second_commit(monkeypatch):
    """Fail the stream after the second commit is published but before Spark records it, forcing a batch replay."""
    original_rename_to = Location.rename_to

    def rename_and_crash(self, target):
        original_rename_to(self, target)
        if target.uri.endswith("commit_no=2") and "held_jobs" not in target.uri:
            raise RuntimeError("staged crash")

    monkeypatch.setattr(Location, "rename_to", rename_and_crash)


def test_job_stream_assigns_consecutive_ids_and_writes_lines_exactly_once(
    spark, scattered, awkward_dir, replica, crash_after_second_commit
):
    options = {"root": replica.root.uri, "files_per_batch": 1}
    with pytest.raises(StreamingQueryException, match="staged crash"):
        stream_jobs(spark, scattered, **options)
    result_df = stream_jobs(spark, scattered, **options).drop("first_id")
    sql = f"SELECT * EXCLUDE (first_id) FROM ({load_sql_definition('cargomirror.streaming', 'stream_jobs')})"
    assert collect_spark_result(result_df) == collect_duckdb_result(sql, awkward_dir)
    ids = values(replica.read(JOBS.header), "id")
    assert ids == list(range(1, len(ids) + 1))


@pytest.mark.parametrize("separate_source", [False, True])
def test_deferred_jobs_load_after_lower_job_numbers_arrive(
    spark, source_of, tmp_path, replica, crash_after_second_commit, separate_source
):
    def make_jobs(job_numbers):
        return make_documents(
            None,
            "job_no status_code",
            *[(f"J{n:03}", "USE" if n % 7 else "DEL") for n in job_numbers],
        )

    def write_and_ingest(file_no, job_numbers):
        write_input_file(tmp_path, "freight_jobs", file_no, make_jobs(job_numbers))
        stream_group(
            landing_source.stream(JOBS.table),
            source,
            replica,
            JOBS,
            str(tmp_path / "progress"),
        ).awaitTermination()

    lines = make_documents(None, "job_no", *[(f"J{n % 60:03}",) for n in range(100)])
    write_input_file(tmp_path, "job_cost_lines", 0, lines)
    write_input_file(tmp_path, "job_totals", 0, [])
    landing_source = ParquetSource(spark, str(tmp_path))
    source = source_of(job_cost_lines=lines) if separate_source else landing_source
    write_and_ingest(1, range(30, 60))
    with pytest.raises(StreamingQueryException, match="staged crash"):
        write_and_ingest(2, range(10))
    write_and_ingest(3, range(10, 30))

    batch_replica = open_replica(spark)
    assert load_group(landing_source, batch_replica, JOBS)["job_master"] == 37
    for target in JOBS.targets:
        assert to_multiset(replica.read(target).drop("id")) == to_multiset(
            batch_replica.read(target).drop("id")
        )
    assert values(replica.read(JOBS.header), "id") == list(range(1, 38))


def test_stream_fails_when_new_file_is_missing_a_column(spark, tmp_path, replica):
    write_input_file(
        tmp_path,
        "finance_docs",
        1,
        make_documents("sales_ledger", "trx_no local_amt", (1, 5)),
    )
    source = ParquetSource(spark, str(tmp_path))
    stream_df = source.stream("finance_docs")
    file = write_input_file(
        tmp_path,
        "finance_docs",
        2,
        make_documents("sales_ledger", "trx_no local_amt", (2, 5)),
    )
    pq.write_table(pq.read_table(file).drop_columns("local_amt"), file)
    with pytest.raises(StreamingQueryException, match="lacks the columns? local_amt"):
        stream_group(
            stream_df, source, replica, SALES_LEDGER, str(tmp_path / "progress")
        ).awaitTermination()
    assert get_file_mtimes(replica.root.uri) == {}


def test_invoice_stream_respects_high_watermark_across_batches(
    spark, tmp_path, replica, crash_after_second_commit
):
    def write_and_ingest(file_no, *rows):
        write_input_file(
            tmp_path,
            "finance_docs",
            file_no,
            make_documents("credit_invoice", "trx_no ref_no", *rows),
        )
        stream_available_to_replica(
            spark, str(tmp_path), CREDIT_INVOICE, replica.root.uri
        )

    write_input_file(
        tmp_path,
        "finance_lines",
        0,
        make_documents("credit_invoice", "trx_no", *[(n,) for n in range(9)]),
    )
    write_and_ingest(1, (1, "A"), (4, "A"))
    with pytest.raises(StreamingQueryException, match="staged crash"):
        write_and_ingest(2, (3, "late"), (5, "A"))
    write_and_ingest(3, (6, "B"))
    expected = [(4, 1), (5, 2), (6, 3)]
    for target in CREDIT_INVOICE.targets:
        assert to_multiset(
            replica.history(target).select("trx_no", "commit_no")
        ) == to_multiset(expected)


def test_ledger_stream_loads_late_entries_from_old_file_and_keeps_high_watermark(
    spark, tmp_path, replica
):
    write_input_file(
        tmp_path,
        "finance_docs",
        1,
        make_documents("sales_ledger", "trx_no", (1,), (9,)),
    )
    stream_available_to_replica(spark, str(tmp_path), SALES_LEDGER, replica.root.uri)
    os.utime(
        write_input_file(
            tmp_path,
            "finance_docs",
            2,
            make_documents("sales_ledger", "trx_no", (1,), (5,)),
        ),
        (1e9, 1e9),
    )
    stream_available_to_replica(spark, str(tmp_path), SALES_LEDGER, replica.root.uri)
    assert values(replica.read(SALES_LEDGER.header), "trx_no") == [1, 5, 9]
    assert load_group(ParquetSource(spark, str(tmp_path)), replica, SALES_LEDGER) == {
        "sales_ledger": 0
    }


def test_running_stream_picks_up_new_files(spark, tmp_path, replica):
    (tmp_path / "finance_docs.parquet").mkdir()
    source = ParquetSource(spark, str(tmp_path))
    stream_df = source.stream("finance_docs")
    query = stream_group(
        stream_df,
        source,
        replica,
        SALES_LEDGER,
        str(tmp_path / "progress"),
        every="100 milliseconds",
    )
    try:
        for cursor in (2, 1):
            file = write_input_file(
                tmp_path / "upload",
                "finance_docs",
                cursor,
                make_documents("sales_ledger", "trx_no", (cursor,)),
            )
            file.rename(tmp_path / "finance_docs.parquet" / file.name)
            # The first call may return after a trigger that listed the directory just before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(replica.read(SALES_LEDGER.header), "trx_no") == [1, 2]


def test_summary_rejects_second_stream_to_prevent_double_counting(
    spark, awkward, awkward_dir, tmp_path
):
    path = str(tmp_path / "latest")
    stream_latest_approvals(spark, awkward_dir, path=path)
    mtimes_before = get_file_mtimes(path)
    table = LATEST_APPROVALS.table(spark, path)
    second_query = stream_summary(
        awkward.stream("customs_approvals"),
        LATEST_APPROVALS,
        table,
        str(tmp_path / "other"),
    )
    with pytest.raises(StreamingQueryException, match="another stream"):
        second_query.awaitTermination()
    assert get_file_mtimes(path) == mtimes_before
