"""Tests for the physical plan properties required to scale to large tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cargomirror.loads.incremental import read_batch_lines
from cargomirror.operators import joins, ordering
from cargomirror.plans.batches import get_next_batch
from cargomirror.plans.groups import AIR_EXPORT, CUSTOMER_RECEIPT, JOBS
from cargomirror.reports.payables import vat_by_month
from cargomirror.sinks.base import StagedBatch
from tests.helpers import get_physical_plan

NUM_ROWS = 120_000


@pytest.fixture
def lopsided(spark, set_conf):
    """Return a skewed DataFrame (a third of rows share one key), lowering thresholds so Spark treats it as large."""
    set_conf(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    key_expr = "IF(id % 3 = 0, 'hot', CAST(id AS STRING)) AS key"
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        key_expr, "id", "md5(CAST(id AS STRING)) AS payload"
    )


@pytest.fixture
def keys(spark):
    return spark.range(5000).selectExpr(
        "IF(id = 0, 'hot', CAST(id AS STRING)) AS key", "id AS n"
    )


SKEW_CASES = {
    "attach_all": lambda df, keys_df: joins.attach_all(df, keys_df, "key"),
    "attach_all to a hot lookup": lambda df, keys_df: joins.attach_all(
        keys_df, df, "key"
    ),
    "attach_greatest": lambda df, keys_df: joins.attach_greatest(
        df, keys_df, "key", ["n"]
    ),
    "join_exact": lambda df, keys_df: joins.join_exact(
        df, df.groupBy("key").count(), ["key"]
    ),
    "children_of": lambda df, keys_df: joins.children_of(df, keys_df, "key"),
    "unseen, then a lookup": lambda df, keys_df: joins.attach_all(
        joins.filter_new_keys(df, keys_df.filter("n > 0"), "key"), keys_df, "key"
    ),
    "sort_evenly": lambda df, keys_df: ordering.sort_evenly(df, ["key"]),
    "number_rows of copies": lambda df, keys_df: ordering.add_row_number(
        df.select("key"), ["key"], "id"
    ),
    "running_total": lambda df, keys_df: ordering.running_total(
        df, "key", ["id"], "id", "total"
    ),
}


@pytest.mark.parametrize("case", SKEW_CASES)
def test_hot_key_is_distributed_across_partitions(lopsided, keys, case):
    result_df = SKEW_CASES[case](lopsided, keys).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = (
        result_df.toArrow()["task"].value_counts().field("counts").to_pylist()
    )
    assert sum(partition_sizes) >= NUM_ROWS / 3
    assert max(partition_sizes) < NUM_ROWS / 5


@pytest.mark.parametrize(
    ("batch_rows", "kept"), [(2, 2), (joins.MAX_BROADCAST_ROWS + 1, NUM_ROWS)]
)
def test_batch_keys_are_broadcast_only_within_row_limit(
    lopsided, keys, batch_rows, kept
):
    filtered_df = joins.prefilter(
        lopsided, keys.filter("n IN (1, 2)"), batch_rows, ["key"]
    )
    assert filtered_df.count() == kept
    assert "Exchange hashpartitioning" not in get_physical_plan(filtered_df)
    assert ("Broadcast" in get_physical_plan(filtered_df)) == (kept < NUM_ROWS)


def test_small_backlog_prefilters_lookup_before_shuffle(awkward):
    plan = get_physical_plan(get_next_batch(awkward, AIR_EXPORT, after=5))
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n(?:.*Filter.*\n)?.*FileScan parquet \[awb_no#\d+,awb_code",
        plan,
    )


def test_resumed_run_prefilters_lines_with_string_parent_key_before_shuffle(
    awkward, set_conf
):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_physical_plan(
        read_batch_lines(
            awkward, JOBS, StagedBatch(awkward.read(JOBS.table), 100), resumed=True
        )
    )
    assert re.search(
        r"BroadcastHashJoin.*LeftSemi.*\n(?:.*Filter.*\n)?.*FileScan parquet \[job_no#\d+,line_",
        plan,
    )


def test_sorted_lines_scan_prunes_columns_and_pushes_down_batch_range(
    awkward, set_conf
):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(
        read_batch_lines(
            awkward,
            CUSTOMER_RECEIPT,
            StagedBatch(awkward.read("finance_docs"), 100, lowest=3, highest=9),
        )
    )
    assert "GreaterThan(trx_no,2)" in plan and "LessThanOrEqual(trx_no,9)" in plan
    assert "item_code" not in plan


def test_partial_deduplication_precedes_every_shuffle(awkward):
    plan = get_physical_plan(get_next_batch(awkward, AIR_EXPORT, after=None))
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan
            )
        )
        == 3
    )
    assert plan.count("Exchange hashpartitioning") == 3


def test_doc_kind_and_watermark_filters_are_pushed_down(awkward, set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(get_next_batch(awkward, CUSTOMER_RECEIPT, after=5))
    assert (
        "EqualTo(doc_kind,customer_receipt)" in plan and "GreaterThan(trx_no,5)" in plan
    )
    assert "vessel_name" not in plan


def test_report_over_two_doc_kinds_scans_once_and_prunes_columns(spark, awkward):
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(vat_by_month(spark, awkward))
    )
    assert len(scanned_columns.split(",")) == 9
