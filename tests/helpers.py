"""Test helpers for inspecting results, query plans and output files, and for simulating executor loss."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from cargomirror.sources.schemas import SCHEMAS


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset, rounding doubles to ten significant digits."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in rows
    )


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    return sorted(
        (row[0] for row in df.select(column).collect()),
        key=lambda value: (value is not None, value),
    )


def collect_spark_result(df: DataFrame) -> tuple[list[tuple[str, str]], Counter]:
    """Return the DataFrame's dtypes and a multiset of its rows."""
    return df.dtypes, to_multiset(df)


def collect_duckdb_result(
    sql: str, source_dir: str | Path
) -> tuple[list[tuple[str, str]], Counter]:
    """Run a DuckDB query over the tables in ``source_dir`` and return Spark-style dtypes and a multiset of rows."""
    spark_type_names = {
        "varchar": "string",
        "integer": "int",
        "timestamp": "timestamp_ntz",
    }
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        result = conn.sql(sql)
        types = [
            spark_type_names.get(name, name)
            for name in (str(sql_type).lower() for sql_type in result.types)
        ]
        return list(zip(result.columns, types, strict=True)), to_multiset(
            result.fetchall()
        )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Once ``df`` has been collected, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def get_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map every file under ``directory`` to its modification time."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def make_documents(kind: str | None, columns: str, *rows: tuple) -> list[dict]:
    """Source rows of one kind from tuples, such as ``documents("sales_ledger", "trx_no ref_no", (1, "A"))``."""
    return [
        dict(zip(columns.split(), row, strict=True))
        | ({"doc_kind": kind} if kind else {})
        for row in rows
    ]


def simulate_executor_loss(spark: SparkSession) -> None:
    """Report the only executor as lost. Call ``restore_executor`` before other tests use the session."""
    sc = spark._jsc.sc()
    loss_reason = getattr(
        getattr(spark._jvm, "org.apache.spark.scheduler.ExecutorKilled$"), "MODULE$"
    )
    sc.dagScheduler().executorLost(sc.env().executorId(), loss_reason)


def restore_executor(spark: SparkSession) -> None:
    """Re-register the lost executor's block manager.

    A local session never re-registers on its own: it would lose every later task result over 1 MB and exit
    after 60 failed heartbeats.
    """
    # Executor-loss events and jobs share one scheduler queue, so running a job drains any pending loss events.
    spark.range(1).collect()
    env = spark._jsc.sc().env()
    block_manager = env.blockManager()
    memory_manager = env.memoryManager()
    endpoint_field = block_manager.getClass().getDeclaredField("storageEndpoint")
    endpoint_field.setAccessible(True)
    block_manager.master().registerBlockManager(
        block_manager.blockManagerId(),
        block_manager.diskBlockManager().localDirsString(),
        memory_manager.maxOnHeapStorageMemory(),
        memory_manager.maxOffHeapStorageMemory(),
        endpoint_field.get(block_manager),
        False,
    )
