"""Tests for Parquet and catalog sources, atomic Parquet writes, and the shared scratch directory."""

from __future__ import annotations

import shutil
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from cargomirror import load_group, open_source
from cargomirror.loads.exports import try_append_batches
from cargomirror.plans.groups import CUSTOMS, SALES_LEDGER
from cargomirror.scratch import get_scratch_folder
from cargomirror.sinks import ConcurrentWriteError, ParquetReplica, ParquetTable
from cargomirror.sinks.commits import CommitFolder
from cargomirror.sources import MissingColumnsError
from cargomirror.sources.schemas import SCHEMAS
from cargomirror.storage import Location
from tests.helpers import to_multiset, make_documents, get_file_mtimes, values
from tests.samples import write_table, write_tables


def make_approvals(*cursors):
    return make_documents(
        None, "trx_no booking_no", *[(cursor, f"B{cursor}") for cursor in cursors]
    )


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable.create(
        spark, str(tmp_path / "table"), "number BIGINT, amount DECIMAL(4,2)"
    )


def test_missing_unreadable_and_incomplete_sources_fail(spark, awkward_dir, tmp_path):
    bookings = pq.read_table(f"{awkward_dir}/sea_bookings.parquet")
    pq.write_table(bookings.drop_columns("eta_date"), tmp_path / "sea_bookings.parquet")
    # Deliberately corrupted for the test.
    (tmp_path / "job_totals.parquet").write_text("this is no Parquet file")
    source = open_source(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="freight_jobs"):
        source.read("freight_jobs")
    with pytest.raises(Py4JJavaError, match="not a Parquet file"):
        source.read("job_totals")
    with pytest.raises(MissingColumnsError, match="eta_date"):
        source.read("sea_bookings")


@pytest.mark.parametrize("column", ["local_amt", "doc_kind", "posted_at"])
@pytest.mark.parametrize("incomplete", ["a", "b", "c"])
def test_missing_column_in_any_file_fails_the_load(
    spark, tmp_path, replica, incomplete, column
):
    for cursor, name in enumerate("abc"):
        file = tmp_path / "finance_docs.parquet" / f"{name}.parquet"
        write_table(
            file,
            "finance_docs",
            make_documents("sales_ledger", "trx_no local_amt", (cursor, 5)),
        )
        if name == incomplete:
            pq.write_table(pq.read_table(file).drop_columns(column), file)
    with pytest.raises(MissingColumnsError, match=column):
        load_group(open_source(spark, tmp_path), replica, SALES_LEDGER)
    assert get_file_mtimes(replica.root.uri) == {}


def test_schema_validation_reads_only_footers_and_checks_new_files(spark, tmp_path):
    files = [
        tmp_path / "in [1]" / "customs_approvals.parquet" / f"{name} 1%.parquet"
        for name in "abc"
    ]
    source = open_source(spark, tmp_path / "in [1]")
    for file in files[:2]:
        write_table(file, CUSTOMS.table, make_approvals(1, 2))
        # The data pages are deliberately corrupted for the test.
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - footer_size - 4)
            + content[-footer_size:]
        )
    source.read(CUSTOMS.table)

    write_table(files[2], CUSTOMS.table, make_approvals(3))
    pq.write_table(pq.ParquetFile(files[2]).read().drop_columns("approve_by"), files[2])
    with pytest.raises(MissingColumnsError, match="approve_by"):
        source.read(CUSTOMS.table)


def test_source_partitioned_by_kind(spark, awkward, tmp_path):
    awkward.read("cargo_lines").write.partitionBy("doc_kind").parquet(
        str(tmp_path / "cargo_lines.parquet")
    )
    actual_df = (
        open_source(spark, tmp_path)
        .read("cargo_lines", "sea_import")
        .select(*SCHEMAS["cargo_lines"].names)
    )
    assert to_multiset(actual_df) == to_multiset(
        awkward.read("cargo_lines", "sea_import")
    )


def test_catalog_source_conforms_to_declared_schema(spark, awkward):
    lines_df = awkward.read("job_cost_lines")
    lines_df.withColumn(
        "line_item_no", lines_df.line_item_no.cast("string")
    ).createGlobalTempView("job_cost_lines")
    actual_df = open_source(spark, "catalog:global_temp").read("job_cost_lines")
    assert actual_df.dtypes == lines_df.dtypes
    assert to_multiset(actual_df) == to_multiset(lines_df)


def test_adjacent_date_ranges_cover_every_row_once(source_of):
    cutoff = date(2024, 1, 1)
    jobs = [
        ("early", datetime(2023, 12, 31, 23, 59)),
        ("midnight", datetime(2024, 1, 1)),
        ("unknown", None),
    ]
    source = source_of(
        freight_jobs=make_documents(None, "job_no create_date_time", *jobs)
    )
    assert values(source.posted(before=cutoff).read("freight_jobs"), "job_no") == [
        "early"
    ]
    assert values(source.posted(since=cutoff).read("freight_jobs"), "job_no") == [
        "midnight",
        "unknown",
    ]


def test_supports_paths_with_spaces_commas_and_brackets(spark, tmp_path):
    source = open_source(
        spark,
        write_tables(tmp_path / "in [1], {a}", customs_approvals=make_approvals(1, 2)),
    )
    replica = ParquetReplica(spark, str(tmp_path / "out [1], {a}"))
    rows_written = [
        load_group(source, replica, CUSTOMS, batch_size=1)["customs_privilege"]
        for _ in range(3)
    ]
    assert rows_written == [1, 1, 0]
    assert values(replica.read(CUSTOMS.header), "trx_no") == [1, 2]


def test_append_resolves_columns_by_position_and_preserves_schema(spark, table):
    table.append(spark.sql("SELECT 1 AS amount, 2 AS number"))
    snapshot_df = table.read()
    table.append(spark.sql("SELECT 3 AS x, NULL AS x"))
    assert table.read().dtypes == [("number", "bigint"), ("amount", "decimal(4,2)")]
    assert to_multiset(table.read()) == to_multiset([(1, 2), (3, None)])
    assert to_multiset(snapshot_df) == to_multiset([(1, 2)])


def test_append_rejects_missing_table_and_column_count_mismatch(spark, table, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(FileNotFoundError):
        ParquetTable(spark, str(tmp_path / "elsewhere"))
    with pytest.raises(FileExistsError):
        ParquetTable.create(spark, str(tmp_path / "table"), "other STRING")
    with pytest.raises(ValueError, match="3 columns"):
        table.append(spark.sql("SELECT 1, 2, 3"))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_invalid_row_rolls_back_all_tasks_and_empty_batch_is_skipped(
    spark, table, tmp_path
):
    mtimes_before = get_file_mtimes(tmp_path)
    df = spark.range(101, numPartitions=8).selectExpr("id", "id")
    result = table.offer(df)
    assert result.status == "rolled_back" and "100 does not fit" in str(result.error)
    assert table.offer(df.filter("id < 0")).status == "skipped"
    # Spark may still be cancelling the other tasks, so their hidden staging files can linger briefly.
    assert {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if "_staging-" not in str(path)
    } == mtimes_before
    assert table.read().isEmpty()
    assert (
        table.offer(df.filter("id < 100")).rows_written == table.read().count() == 100
    )


def test_appends_continue_after_failed_batch(spark, table):
    batches = [
        spark.range(*bounds).selectExpr("id", "id")
        for bounds in ((1, 3), (99, 102), (5, 6), (0, 0))
    ]
    assert to_multiset(try_append_batches(table, batches, "amount")) == to_multiset(
        [
            (1, 2, "committed", 2, 3),
            (2, 3, "rolled_back", 2, 3),
            (3, 1, "committed", 3, 8),
            (4, 0, "skipped", 3, 8),
        ]
    )


def test_orphaned_staging_files_are_ignored_and_not_deleted(source_of, replica):
    load_group(source_of(customs_approvals=make_approvals(1)), replica, CUSTOMS)
    group_dir = Path(replica.root.uri) / "customs"
    orphaned_dir = shutil.copytree(
        group_dir / "commit_no=1", group_dir / "_staging-killed"
    )
    load_group(source_of(customs_approvals=make_approvals(1, 2)), replica, CUSTOMS)
    assert values(replica.read(CUSTOMS.header), "trx_no") == [1, 2]
    assert get_file_mtimes(orphaned_dir)


def test_incomplete_object_store_commit_is_not_visible(source_of, replica, monkeypatch):
    def crash_before_publishing(file):
        if file.uri.endswith("_published"):
            raise ConnectionError("staged crash")
        original_touch(file)

    source = source_of(customs_approvals=make_approvals(1, 2))
    original_touch = Location.touch
    monkeypatch.setattr(Location, "renames_atomically", False)
    # Publishing must avoid renames, which copy every file on an object store.
    monkeypatch.delattr(Location, "rename_to")
    load_group(source, replica, CUSTOMS, batch_size=1)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Location, "touch", crash_before_publishing)
        load_group(source, replica, CUSTOMS)
    assert get_file_mtimes(f"{replica.root.uri}/customs/commit_no=2/customs_privilege")
    assert values(replica.read(CUSTOMS.header), "trx_no") == [1]

    load_group(source, replica, CUSTOMS)
    assert to_multiset(
        replica.history(CUSTOMS.header).select("trx_no", "commit_no")
    ) == to_multiset([(1, 1), (2, 3)])


def test_high_watermark_uses_commit_tag_and_falls_back_to_table_scan(
    source_of, replica, monkeypatch
):
    source = source_of(customs_approvals=make_approvals(-5, -2))
    load_group(source, replica, CUSTOMS)
    with monkeypatch.context() as patch:
        patch.delattr(CommitFolder, "read")
        assert load_group(source, replica, CUSTOMS) == {"customs_privilege": 0}
    untagged_dir = shutil.copytree(
        replica.root.uri,
        f"{replica.root.uri}-copy",
        ignore=shutil.ignore_patterns("_*"),
    )
    assert (
        ParquetReplica(source.spark, untagged_dir).highest(CUSTOMS.header)
        == replica.highest(CUSTOMS.header)
        == -2
    )


@pytest.mark.parametrize("atomic", [True, False])
def test_conflicting_concurrent_write_is_not_committed(
    source_of, replica, monkeypatch, atomic
):
    monkeypatch.setattr(Location, "renames_atomically", atomic)
    source = source_of(customs_approvals=make_approvals(1, 2))
    with pytest.raises(ConcurrentWriteError), replica.transaction(
        CUSTOMS.header
    ) as stale_transaction:
        stale_transaction.append(
            CUSTOMS.header, CUSTOMS.header.cleanse(source.read(CUSTOMS.table))
        )
        load_group(source, replica, CUSTOMS)
    assert values(replica.read(CUSTOMS.header), "trx_no") == [1, 2]
    # Without atomic renames, the stale transaction had already reserved commit number 1 for its directory.
    expected_commit_no = 1 if atomic else 2
    assert [path.name for path in (Path(replica.root.uri) / "customs").iterdir()] == [
        f"commit_no={expected_commit_no}"
    ]


def test_scratch_folder_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_scratch_folder(spark).uri


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
