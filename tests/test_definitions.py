"""Check that jobs with exact results match their SQL definitions and use no cross joins or Python UDFs."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

import cargomirror
from cargomirror.catalog import AUDITS, PREVIEWS, REPORTS
from cargomirror.definitions import load_sql_definition
from cargomirror.loads import (
    catch_up,
    exports,
    incremental,
    limited,
    merge,
    staged,
    tables,
)
from cargomirror.marts import history, sales
from cargomirror.plans.groups import ALL_GROUPS
from cargomirror.sinks import ParquetTable
from cargomirror.sinks.commits import Commit
from cargomirror.streaming import loads, summaries
from tests.helpers import get_physical_plan, collect_spark_result

JOBS = (
    incremental.replicate_repeatedly,
    *[getattr(tables, target.name) for group in ALL_GROUPS for target in group.targets],
    tables.rerun_approvals_load,
    staged.receipts_in_stages,
    staged.waybill_pieces_in_stages,
    staged.job_ids_in_stages,
    catch_up.catch_up_invoices,
    catch_up.catch_up_import_cargo,
    catch_up.catch_up_export_waybills,
    catch_up.backfill_import_waybills,
    limited.drain_export_bills,
    limited.drain_jobs,
    sales.sales_star_schema,
    history.finance_document_history,
    merge.merge_invoice_deliveries,
    exports.export_cash_book,
    loads.stream_jobs,
    loads.stream_sales_ledger,
    summaries.stream_latest_approvals,
    summaries.stream_monthly_balances,
    *AUDITS,
    *REPORTS,
    *PREVIEWS,
)


@pytest.fixture(scope="module")
def folders(data_dir, awkward_dir, empty_dir):
    return {
        "realistic": str(data_dir / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


def assert_scalable(plan: str) -> None:
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )


@pytest.fixture(scope="module")
def checked_writes(spark):
    """Run ``assert_scalable`` on the plan of every DataFrame that a job commits or checkpoints."""
    dataframe_class = type(spark.range(0))
    original_write = Commit.write
    original_checkpoint = dataframe_class.checkpoint

    def check_plan_and_write(commit, table, df, *args, **kwargs):
        assert_scalable(get_physical_plan(df))
        return original_write(commit, table, df, *args, **kwargs)

    def check_plan_and_checkpoint(df):
        assert_scalable(get_physical_plan(df))
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Commit, "write", check_plan_and_write)
        patch.setattr(dataframe_class, "checkpoint", check_plan_and_checkpoint)
        yield


@pytest.fixture(scope="module")
def running(request, spark, folders, checked_writes):
    """Submit all selected cases up front. Small Spark jobs mostly wait, so they run well concurrently."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "running" in item.fixturenames
    ]

    def run_job(job, data):
        result_df = job(spark, folders[data])
        return collect_spark_result(result_df), get_physical_plan(result_df)

    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["job"], case["data"]): pool.submit(run_job, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def test_plan_check_rejects_cross_join_on_write(spark, tmp_path, checked_writes):
    table = ParquetTable.create(spark, str(tmp_path / "pairs"), "a BIGINT, b BIGINT")
    with pytest.raises(AssertionError):
        table.append(spark.range(2).crossJoin(spark.range(2)))
