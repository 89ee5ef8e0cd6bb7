"""Tests that results stay correct when an executor and all shuffle output are lost mid-job."""

from __future__ import annotations

import pytest

from cargomirror.definitions import load_sql_definition
from cargomirror.loads.catch_up import catch_up_export_waybills
from cargomirror.loads.tables import job_master
from cargomirror.reports.receivables import (
    invoice_adjustment_chains,
    ledger_running_balance,
)
from tests.helpers import (
    simulate_executor_loss,
    restore_executor,
    collect_spark_result,
    collect_duckdb_result,
)


@pytest.fixture
def losses(spark, monkeypatch):
    """Simulate losing the only executor after every checkpoint and yield the list of checkpointed DataFrames."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    checkpointed_dfs = []

    def checkpoint_and_lose_executor(df):
        checkpointed_dfs.append(original_checkpoint(df))
        simulate_executor_loss(spark)
        return checkpointed_dfs[-1]

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_and_lose_executor)
    yield checkpointed_dfs
    restore_executor(spark)


@pytest.mark.parametrize(
    "job",
    [
        job_master,
        catch_up_export_waybills,
        ledger_running_balance,
        invoice_adjustment_chains,
    ],
)
def test_job_result_is_correct_after_executor_loss(
    spark, awkward_dir, set_conf, losses, job
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sql = load_sql_definition(job.__module__.rpartition(".")[0], job.__name__)
    assert collect_spark_result(job(spark, awkward_dir)) == collect_duckdb_result(
        sql, awkward_dir
    )
    assert losses


def test_restored_executor_returns_large_results(spark):
    simulate_executor_loss(spark)
    restore_executor(spark)
    digests_df = spark.range(40_000, numPartitions=1).selectExpr(
        "sha2(string(id), 256)"
    )
    assert len(digests_df.collect()) == 40_000
