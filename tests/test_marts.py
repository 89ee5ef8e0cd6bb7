"""Tests for the contents of persisted data marts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from cargomirror.definitions import load_sql_definition
from cargomirror.marts.builds import read_latest_build, open_mart
from cargomirror.marts.history import get_documents_as_of, finance_document_history
from cargomirror.marts.sales import FACTS, build_sales_mart
from cargomirror.plans.documents import read_current_headers
from cargomirror.plans.groups import CREDIT_INVOICE
from tests.helpers import (
    to_multiset,
    make_documents,
    collect_spark_result,
    collect_duckdb_result,
    values,
)


def test_facts_use_surrogate_keys_and_reads_return_latest_build(
    spark, source_of, tmp_path
):
    mart = open_mart(spark, str(tmp_path / "mart"))
    with pytest.raises(FileNotFoundError):
        read_latest_build(mart, FACTS)
    invoices = [(1, "R", "Old", "J"), (2, "R", "Acme ", "J "), (3, "S", " ", "J")]
    source = source_of(
        finance_docs=make_documents(
            "credit_invoice", "trx_no ref_no customer_name job_no", *invoices
        ),
        finance_lines=make_documents(
            "credit_invoice",
            "trx_no item_code",
            (1, "GONE"),
            (2, "FRT"),
            (2, "FRT"),
            (3, "THC"),
        ),
        freight_jobs=make_documents(
            None, "job_no job_type", ("J", "AE"), ("J ", "SE "), ("K", "WH")
        ),
    )
    for build_source in (source_of(), source):
        build_sales_mart(build_source, mart)
    facts_df, customers_df, jobs_df, items_df = read_latest_build(
        mart, FACTS, "customers", "jobs", "items"
    )
    assert not [name for name, dtype in facts_df.dtypes if dtype == "string"]
    keys_df = facts_df.select("trx_no", "customer_key", "job_key", "item_key")
    assert to_multiset(keys_df) == to_multiset([(2, 1, 1, 1)] * 2 + [(3, 0, 1, 2)])
    assert to_multiset(customers_df) == to_multiset([(0, None), (1, "Acme")])
    assert to_multiset(jobs_df) == to_multiset([(1, "J", "SE")])
    assert to_multiset(items_df) == to_multiset([(1, "FRT"), (2, "THC")])


def test_history_handles_reference_spanning_many_partitions(spark, source_of, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    start = datetime(2024, 1, 1)
    timestamps = [start + timedelta(n // 3 + rng.randrange(4)) for n in range(300)]
    rows = [
        (n, rng.choice([None] * 5 + ["A"]), posted_at, n)
        for n, posted_at in enumerate(timestamps)
    ]
    # Backdate this version so far that entire partitions contain only versions that were never current.
    rows[200] = (200, None, start + timedelta(20), 7)
    source = source_of(
        finance_docs=make_documents(
            "credit_invoice", "trx_no ref_no posted_at invoice_and_vat_local_amt", *rows
        )
    )
    history_df = finance_document_history(spark, source)
    sql = load_sql_definition("cargomirror.marts", "finance_document_history")
    assert collect_spark_result(history_df) == collect_duckdb_result(
        sql, source.root.uri
    )
    as_of = start + timedelta(80)
    source_as_of = source.posted(before=as_of + timedelta(seconds=1))
    assert values(get_documents_as_of(history_df, as_of), "trx_no") == values(
        read_current_headers(source_as_of, CREDIT_INVOICE), "trx_no"
    )
