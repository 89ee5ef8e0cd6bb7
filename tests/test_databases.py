"""Tests for JDBC sources and replicas, using the embedded Derby database that ships with Spark."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cargomirror import load_group
from cargomirror.database import Database
from cargomirror.frames import create_empty_df, create_literal_df
from cargomirror.loads.copying import copy_group
from cargomirror.plans.batches import get_next_batch
from cargomirror.plans.groups import AIR_EXPORT, CUSTOMER_RECEIPT, CUSTOMS, JOBS
from cargomirror.sinks import (
    ConcurrentWriteError,
    DatabaseReplica,
    DatabaseTable,
    LinesMismatchError,
    Table,
)
from cargomirror.sources import DatabaseSource
from cargomirror.sources.jdbc import MAX_PUSHDOWN_BATCH_ROWS
from tests.helpers import to_multiset, make_documents, get_physical_plan, values
from tests.samples import PLACEHOLDER_TIMESTAMP


@pytest.fixture
def database(spark):
    return Database(
        spark,
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        connections=4,
        rows_per_connection=10,
    )


def create_table(database, name, df):
    """Create a table with VARCHAR string columns. Spark can write nulls only to Derby's unsortable CLOBs."""
    type_overrides = {"string": "VARCHAR(99)", "timestamp_ntz": "TIMESTAMP"}
    columns_ddl = ", ".join(
        f'"{column}" {type_overrides.get(sql_type, sql_type)}'
        for column, sql_type in df.dtypes
    )
    database.create_table(f"raw_{name}", df)
    with database.statements() as statements:
        statements.execute(f"CREATE TABLE {name} ({columns_ddl})")
        statements.execute(f"INSERT INTO {name} SELECT * FROM raw_{name}")


def create_replica(database, group):
    """Create an empty replica whose column names differ from the library's schemas."""
    for target in group.targets:
        renamed_df = create_empty_df(database.spark, target.schema).toDF(
            *[f"c{n}" for n in range(len(target.schema))]
        )
        create_table(database, f"bi_{target.name}", renamed_df)
    return DatabaseReplica(
        database, {target.name: f"bi_{target.name}" for target in group.targets}
    )


def count_staging_tables(database):
    return database.query(
        "SELECT tablename FROM sys.systables WHERE tablename LIKE 'STAGING%'"
    ).count()


def test_jdbc_round_trip_preserves_values(spark, database):
    year_end = datetime(2024, 12, 31, 23, 59, 59, 999999)
    rows = [
        (1, None, None),
        (2, "", PLACEHOLDER_TIMESTAMP),
        (3, "  ", year_end),
        (4, "ท่าเรือ 🚢 ", None),
        (5, "x" * 70_000, None),
    ]
    database.create_table(
        "t", create_literal_df(spark, rows, "N INT, TEXT STRING, MOMENT TIMESTAMP_NTZ")
    )
    assert to_multiset(database.query("SELECT * FROM t")) == to_multiset(rows)
    assert values(
        database.query(
            "SELECT n FROM t WHERE moment = TIMESTAMP('1900-01-01 00:00:00')"
        ),
        "N",
    ) == [2]


@pytest.mark.parametrize("column", ["job_no", "line_item_no"])
def test_parallel_read_returns_every_row_once(awkward, database, column):
    lines_df = awkward.read("job_cost_lines")
    create_table(database, "lines", lines_df)
    actual_df = database.query("SELECT * FROM lines", split_on=column)
    assert actual_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert to_multiset(actual_df) == to_multiset(lines_df)


def test_outlier_key_does_not_skew_partitions(spark, database):
    database.create_table(
        "t", spark.range(400).selectExpr("IF(id = 0, 9000000000000, id) AS n")
    )
    partition_sizes = values(
        database.query("SELECT * FROM t", split_on="n")
        .groupBy(F.spark_partition_id())
        .count(),
        "count",
    )
    assert partition_sizes == [100] * database.connections


def test_staging_tables_match_target_column_types(spark, database, monkeypatch):
    def get_column_types(table_name):
        query = f"""SELECT columnname, CAST(columndatatype AS VARCHAR(99)) AS kind FROM sys.syscolumns
            JOIN sys.systables ON referenceid = tableid WHERE tablename = '{table_name.upper()}'"""
        return to_multiset(database.query(query))

    def record_types_and_insert(self, name, df):
        staging_types.append(get_column_types(name))
        original_insert(self, name, df)

    with database.statements() as statements:
        statements.execute(
            "CREATE TABLE book (entry SMALLINT, amount NUMERIC(9,3), received TIMESTAMP, note CLOB)"
        )
    staging_types = []
    original_insert = Database.insert
    monkeypatch.setattr(Database, "insert", record_types_and_insert)
    rows = [
        (1, 5, datetime(2024, 12, 31, 23, 59, 59, 999999), None),
        (2, None, PLACEHOLDER_TIMESTAMP, "x"),
    ]
    batch_df = create_literal_df(
        spark, rows, "a BIGINT, b DECIMAL(19,4), c TIMESTAMP_NTZ, d STRING"
    )
    table = Table("book", batch_df.schema, "book")
    replica = DatabaseReplica(database)
    with replica.transaction(table) as transaction:
        transaction.append(table, batch_df)
    assert staging_types == [get_column_types("book")] and len(staging_types[0]) == 4
    assert to_multiset(replica.read(table)) == to_multiset(rows)


@pytest.mark.parametrize(
    ("product", "statement"),
    [
        ("sqlserver", "SELECT * INTO s FROM t WHERE 1 = 0"),
        ("mysql", "CREATE TABLE s AS SELECT * FROM t WHERE 1 = 0"),
        ("db2", "CREATE TABLE s AS (SELECT * FROM t) WITH NO DATA"),
    ],
)
def test_staging_ddl_copies_target_schema_in_other_dialects(spark, product, statement):
    assert (
        Database(spark, f"jdbc:{product}://db.example.com").empty_copy_sql("s", "t")
        == statement
    )


def test_database_replica_rejects_headers_without_lines(awkward, database):
    with pytest.raises(LinesMismatchError):
        load_group(awkward, DatabaseReplica(database), CUSTOMER_RECEIPT.without_lines())


def test_failed_connection_raises_database_error(spark, awkward, replica):
    missing_database = Database(spark, "jdbc:derby:memory:absent")
    with pytest.raises(Py4JJavaError, match="Database 'memory:absent' not found"):
        load_group(DatabaseSource(missing_database), replica, CUSTOMS)
    with pytest.raises(Py4JJavaError, match="Database 'memory:absent' not found"):
        load_group(awkward, DatabaseReplica(missing_database), CUSTOMS)


def test_source_with_table_per_kind_and_pascal_case_columns(awkward, database, replica):
    table_mapping = {
        "air_waybills.air_export": "awb",
        "air_cost_sheets": "sheet",
        "cargo_lines.air_export": "piece",
    }
    for logical_name, physical_name in table_mapping.items():
        df = awkward.read(*logical_name.split(".")).drop("doc_kind", "posted_at")
        renamed_df = df.toDF(
            *[column.title().replace("_", "") for column in df.columns]
        )
        create_table(database, physical_name, renamed_df)
    source = DatabaseSource(database, table_mapping)
    database_replica = create_replica(database, AIR_EXPORT)
    assert set(values(source.read("air_waybills"), "doc_kind")) == {"air_export"}
    assert '"TrxNo" > 7' in get_physical_plan(
        source.read("air_waybills", "air_export", after=7)
    )

    for batch_size in (30, None, None):
        assert load_group(
            source, database_replica, AIR_EXPORT, batch_size
        ) == load_group(awkward, replica, AIR_EXPORT, batch_size)
    for target in AIR_EXPORT.targets:
        assert to_multiset(database_replica.read(target)) == to_multiset(
            replica.read(target)
        )
    assert count_staging_tables(database) == 0


def test_small_batch_key_pushdown_preserves_all_matches(spark, database):
    # Deliberately adversarial keys, made up for the test.
    lookup_keys = ["J1", "", "x' OR '1'='1", "a[b]_%\\", "{0}", "ท่าเรือ", " lead"]
    stored_keys = [key + padding for key in lookup_keys for padding in ("", "  ")]
    create_table(
        database,
        "job_totals",
        create_literal_df(spark, zip([*stored_keys, None]), "job_no STRING"),
    )
    source = DatabaseSource(database).posted(before=PLACEHOLDER_TIMESTAMP)

    def fetch_job_numbers(keys, batch_rows=1):
        batch_df = create_literal_df(spark, zip(keys), "job_no STRING")
        return values(
            source.narrowed("job_totals", "job_no", batch_df, batch_rows).read(
                "job_totals"
            ),
            "job_no",
        )

    for key in lookup_keys:
        assert {key, f"{key}  "} <= set(fetch_job_numbers([f"{key} "]))
    assert fetch_job_numbers(["J1", lookup_keys[2]]) == [
        "J1",
        "J1  ",
        lookup_keys[2],
        f"{lookup_keys[2]}  ",
    ]
    assert fetch_job_numbers([None]) == []
    assert fetch_job_numbers(
        [f"J{n}" for n in range(MAX_PUSHDOWN_BATCH_ROWS)], MAX_PUSHDOWN_BATCH_ROWS
    ) == ["J1", "J1  "]
    assert (
        len(fetch_job_numbers(["J1"], MAX_PUSHDOWN_BATCH_ROWS + 1))
        == len(stored_keys) + 1
    )


def test_planned_batch_is_isolated_from_later_source_updates(source_of, database):
    file_source = source_of(
        air_waybills=make_documents(
            "air_export", "trx_no job_no awb_no", (5, "J5", "A")
        ),
        air_cost_sheets=make_documents(
            None, "awb_no flight_no", ("A", "F1"), ("B", "F2")
        ),
    )
    for table in ("air_waybills", "air_cost_sheets"):
        create_table(database, table, file_source.read(table))
    batch_df = get_next_batch(DatabaseSource(database), AIR_EXPORT, after=1)
    with database.statements() as statements:
        statements.execute("""UPDATE air_waybills SET "awb_no" = 'B'""")
    assert to_multiset(batch_df.select("awb_no", "flight_no")) == to_multiset(
        [("A", "F1")]
    )


def test_job_id_sequence_resumes_in_database_and_parquet_copy(
    awkward, database, replica
):
    database_replica = create_replica(database, JOBS)
    first_counts = load_group(awkward, database_replica, JOBS, batch_size=25)
    assert copy_group(database_replica, replica, JOBS) == first_counts
    with pytest.raises(ValueError, match="already holds"):
        copy_group(database_replica, replica, JOBS)

    second_counts = load_group(awkward, database_replica, JOBS)
    assert load_group(awkward, replica, JOBS) == second_counts and all(
        second_counts.values()
    )
    assert values(database_replica.read(JOBS.header), "id") == list(
        range(1, first_counts["job_master"] + second_counts["job_master"] + 1)
    )
    for target in JOBS.targets:
        assert to_multiset(replica.read(target)) == to_multiset(
            database_replica.read(target)
        )


def test_missing_source_column_fails_the_load(awkward, database, replica):
    database.create_table(CUSTOMS.table, awkward.read(CUSTOMS.table).drop("approve_by"))
    with pytest.raises(AnalysisException, match="approve_by"):
        load_group(DatabaseSource(database), replica, CUSTOMS)


def test_line_constraint_violation_rolls_back_headers(source_of, database):
    replica = create_replica(database, CUSTOMER_RECEIPT)
    with database.statements() as statements:
        statements.execute(
            'ALTER TABLE bi_customer_receipt_detail ADD CHECK ("c1" < 100)'
        )
    source = source_of(
        finance_docs=make_documents("customer_receipt", "trx_no", (1,)),
        finance_lines=make_documents(
            "customer_receipt", "trx_no line_item_no", (1, 1), (1, 100)
        ),
    )
    with pytest.raises(Py4JJavaError, match="check constraint"):
        load_group(source, replica, CUSTOMER_RECEIPT)
    assert [replica.read(target).count() for target in CUSTOMER_RECEIPT.targets] == [
        0,
        0,
    ]
    assert count_staging_tables(database) == 0


def test_standalone_table_appends_atomically_by_column_position(spark, database):
    with database.statements() as statements:
        statements.execute(
            "CREATE TABLE book (entry BIGINT PRIMARY KEY, payer VARCHAR(9), received TIMESTAMP)"
        )
    table = DatabaseTable(database, "book", split_on="ENTRY")
    df = spark.range(40, numPartitions=4).selectExpr(
        "id", "IF(id = 0, 'a ', NULL)", "CAST(NULL AS TIMESTAMP_NTZ)"
    )
    statuses = [
        table.offer(df.filter(predicate)).status
        for predicate in ("id = 0", "true", "false")
    ]
    assert statuses == ["committed", "rolled_back", "skipped"]
    assert to_multiset(table.read()) == to_multiset([(0, "a ", None)])
    with pytest.raises(ValueError, match="1 columns"):
        table.append(df.select("id"))
    with pytest.raises(Py4JJavaError, match="'NOWHERE' does not exist"):
        DatabaseTable(database, "nowhere")


def test_duplicates_from_task_retry_are_not_committed(awkward, database, monkeypatch):
    replica = create_replica(database, CUSTOMS)
    original_insert = Database.insert
    attempts = []

    def insert_with_duplicates_once(self, name, df):
        attempts.append(name)
        original_insert(self, name, df.union(df.limit(3)) if len(attempts) == 1 else df)

    monkeypatch.setattr(Database, "insert", insert_with_duplicates_once)
    rows_written = load_group(awkward, replica, CUSTOMS)["customs_privilege"]
    cursors = values(replica.read(CUSTOMS.header), "trx_no")
    assert len(attempts) == 2
    assert len(cursors) == len(set(cursors)) == rows_written


def test_conflicting_concurrent_write_is_not_committed(source_of, database):
    source = source_of(
        customs_approvals=make_documents(None, "trx_no booking_no", (1, "B"))
    )
    replica = create_replica(database, CUSTOMS)
    with pytest.raises(ConcurrentWriteError), replica.transaction(
        CUSTOMS.header
    ) as stale_transaction:
        stale_transaction.append(
            CUSTOMS.header, CUSTOMS.header.cleanse(source.read(CUSTOMS.table))
        )
        load_group(source, replica, CUSTOMS)
    assert values(replica.read(CUSTOMS.header), "trx_no") == [1]
