from __future__ import annotations

import uuid

import pytest

from cargomirror.cli import main
from cargomirror.database import Database
from cargomirror.loads.merge import current_invoice_table
from cargomirror.plans.groups import CUSTOMS, JOBS, SALES_LEDGER
from cargomirror.streaming.summaries import LATEST_APPROVALS
from tests.helpers import to_multiset, make_documents, values
from tests.samples import write_tables


@pytest.fixture
def folder(spark, tmp_path):
    ledger_docs = make_documents("sales_ledger", "trx_no", (1,), (2,), (3,))
    return write_tables(
        tmp_path / "source",
        customs_approvals=make_documents(
            None, "trx_no booking_no", *[(n, "B") for n in range(1, 26)]
        ),
        finance_docs=ledger_docs + make_documents("credit_invoice", "trx_no", (4,)),
    )


def test_replicate_with_standard_and_custom_batch_sizes(
    spark, folder, replica, tmp_path
):
    batch_args = "--groups customs sales_ledger --batch-size standard --batch-size sales_ledger=2"
    main(
        f"replicate --source {folder} --replica {replica.root.uri} {batch_args} --out {tmp_path}/report".split()
    )
    report_df = spark.read.parquet(f"{tmp_path}/report")
    assert to_multiset(report_df) == to_multiset(
        [("customs_privilege", 1, "loaded"), ("sales_ledger", 2, "loaded")]
    )
    assert values(replica.read(CUSTOMS.header), "trx_no") == [10]


@pytest.mark.parametrize(
    ("command", "stored"), [("catch-up", [10, 20, 25]), ("backfill", [25])]
)
def test_replay_and_drift(folder, replica, capsys, command, stored):
    for subcommand in (command, "recover", "drift"):
        main(
            f"{subcommand} --source {folder} --replica {replica.root.uri} --groups customs".split()
        )
    assert values(replica.read(CUSTOMS.header), "trx_no") == stored
    assert (
        f"|customs_privilege|1|0|{len(stored) - 1}|0|0|"
        in capsys.readouterr().out.replace(" ", "")
    )


def test_copy_and_status(spark, folder, replica, tmp_path):
    for _ in range(2):
        main(
            f"replicate --source {folder} --replica {replica.root.uri} --groups sales_ledger --batch-size 1".split()
        )
    main(
        f"copy --replica {replica.root.uri} --to {tmp_path}/copy --groups sales_ledger customs".split()
    )
    main(
        f"status --replica {tmp_path}/copy --groups sales_ledger customs --out {tmp_path}/sizes".split()
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/sizes")) == to_multiset(
        [("sales_ledger", 2), ("customs_privilege", 0)]
    )
    assert [path.name for path in (tmp_path / "copy").glob("*/*")] == ["commit_no=1"]


def test_streams_and_merge(spark, folder, replica, tmp_path):
    stream_args = f"--inbox {folder} --files-per-batch 1 --progress {tmp_path}/progress"
    main(
        f"stream sales_ledger {stream_args}/ledger --source {folder} --replica {replica.root.uri}".split()
    )
    main(
        f"summarize latest_approvals {stream_args}/latest --table {tmp_path}/latest".split()
    )
    main(
        f"merge-invoices --source {folder} --table {tmp_path}/current --before 2024-01-01".split()
    )
    assert values(replica.read(SALES_LEDGER.header), "trx_no") == [1, 2, 3]
    assert values(
        LATEST_APPROVALS.table(spark, f"{tmp_path}/latest").read(), "version_count"
    ) == [25]
    assert values(
        current_invoice_table(spark, f"{tmp_path}/current").read(), "trx_no"
    ) == [4]


def test_build_mart_and_catch_up_jobs(spark, awkward_dir, replica, tmp_path):
    main(
        f"build document_history --source {awkward_dir} --table {tmp_path}/mart".split()
    )
    main(
        f"catch-up-jobs --source {awkward_dir} --replica {replica.root.uri} --batch-size 4".split()
    )
    assert not spark.read.parquet(
        f"{tmp_path}/mart/commit_no=1/document_history"
    ).isEmpty()
    assert replica.highest(JOBS.header) == replica.read(JOBS.header).count() > 4


def test_report_from_database_configured_in_toml(spark, awkward, tmp_path, monkeypatch):
    # This is a dummy test account. Derby stores each user's tables in a schema named after the user.
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    Database(spark, url, {"user": "clerk"}).create_table(
        "approvals", awkward.read(CUSTOMS.table)
    )
    monkeypatch.setenv("SOURCE_USER", "clerk")
    source_config = f'url = "{url}"\noptions.user = "${{SOURCE_USER}}"\ntables.customs_approvals = "approvals"\n'
    (tmp_path / "source.toml").write_text(source_config)
    main(
        f"report approvals_with_booking --source {tmp_path}/source.toml --out {tmp_path}/out".split()
    )
    expected_df = awkward.read(CUSTOMS.table).filter("booking_no IS NOT NULL")
    assert values(spark.read.parquet(f"{tmp_path}/out"), "trx_no") == values(
        expected_df, "trx_no"
    )


def test_report_accepts_as_of_only_when_supported(spark, folder, tmp_path):
    main(
        f"report ledger_backlog --source {folder} --as-of 2023-01-01 --out {tmp_path}/backlog".split()
    )
    assert values(spark.read.parquet(f"{tmp_path}/backlog"), "trx_no") == [1, 2, 3]
    with pytest.raises(SystemExit, match="takes no --as-of"):
        main(f"report vat_by_month --source {folder} --as-of 2023-01-01".split())


def test_help_describes_each_report(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert "vat_by_month\n    Sales by VAT class" in capsys.readouterr().out
