"""Source tables for tests. All names, numbers and amounts are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
)

from cargomirror.sources.schemas import SCHEMAS

PLACEHOLDER_TIMESTAMP = datetime(1900, 1, 1)
OVERSIZED_AMOUNT = Decimal("99999999999.995")

_KINDS_BY_TABLE = {
    "air_waybills": ["air_export", "air_import"],
    "sea_bills": ["sea_export", "sea_import"],
    "cargo_lines": ["air_export", "sea_export", "sea_import"],
    "finance_docs": [
        "vendor_invoice",
        "credit_invoice",
        "customer_receipt",
        "sales_ledger",
    ],
    "finance_lines": ["vendor_invoice", "credit_invoice", "customer_receipt"],
}
_LOOKUP_TABLES = ("job_totals", "air_cost_sheets", "sea_bookings", "vendor_vat_records")
_HEADER_TABLES = ("air_waybills", "sea_bills", "customs_approvals", "finance_docs")
_KEY_COLUMNS = (
    "job_no",
    "awb_no",
    "mawb_no",
    "bl_no",
    "obl_no",
    "booking_no",
    "ref_no",
    "invoice_no",
    "apply_to_invoice",
)

# Deliberately dirty strings. The last two sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    "  ",
    "\t",
    "\u00a0",
    "-",
    "it's, so\n",
    "\uff5e",
    "\U0001f6a2",
]
_EDGE_CASE_AMOUNTS = [
    None,
    *map(
        Decimal,
        ["0", "1.005", "-1.005", "1.0049", "1.01", "-0.004", "250", "99999999999.9949"],
    ),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    PLACEHOLDER_TIMESTAMP,
    PLACEHOLDER_TIMESTAMP + timedelta(seconds=1),
]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write partial rows to Parquet. Omitted columns are null, except `posted_at`, which has a default."""
    path.parent.mkdir(parents=True, exist_ok=True)
    unknown_columns = {name for row in rows for name in row} - set(SCHEMAS[table].names)
    assert not unknown_columns, f"{table} has no columns {unknown_columns}"
    rows_with_defaults = [{"posted_at": datetime(2023, 6, 1)} | row for row in rows]
    pq.write_table(
        pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables and return their directory. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_table(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables that satisfy only the constraints on cursors, document kinds and posting times.

    The data includes duplicate and null keys, keys that differ only by whitespace or case, one hot key,
    duplicate rows, values in columns that belong to other document kinds, unknown kinds, and posting
    times that fall exactly on the default dates.
    """
    rng = random.Random(seed)
    return {table: _make_edge_case_rows(table, rng) for table in SCHEMAS}


def _make_edge_case_rows(table: str, rng: random.Random) -> list[dict]:
    rows = []
    for kind in (
        [*_KINDS_BY_TABLE[table], "unknown"] if table in _KINDS_BY_TABLE else [None]
    ):
        for row_index in range(50 if table in _LOOKUP_TABLES else 110):
            row = {
                column.name: _make_edge_case_value(column, rng)
                for column in SCHEMAS[table]
            }
            if kind:
                row["doc_kind"] = kind
            if table in _HEADER_TABLES:
                row["trx_no"] = _make_cursor(row_index)
            if "posted_at" in row:
                delay_days = rng.choice([0, 0, 0, 0, 0.5, 14, 70])
                row["posted_at"] = datetime(2024, 1, 1) + timedelta(
                    days=(row_index // 4 - 9) * 14 + delay_days
                )
            rows.append(row)
    if table not in _HEADER_TABLES:
        rows += rng.sample(rows, 8)
    rng.shuffle(rows)
    return rows


def _make_cursor(row_index: int) -> int:
    return row_index - 3 if row_index < 20 else row_index * 100_000_007


def _make_edge_case_value(column: StructField, rng: random.Random):
    if isinstance(column.dataType, StringType):
        if rng.random() < 0.15:
            return rng.choice(_EDGE_CASE_STRINGS)
        number = (
            rng.choice([40, *rng.sample(range(60), 3)])
            if column.name in _KEY_COLUMNS
            else rng.randrange(2)
        )
        return rng.choice(
            ["K{}"] * 6 + ["K{} ", "K{}  ", "k{}", " K{}", "K{}\t"]
        ).format(number)
    if isinstance(column.dataType, DecimalType):
        return rng.choice(_EDGE_CASE_AMOUNTS)
    if isinstance(column.dataType, LongType):
        return rng.choice(
            [
                None,
                _make_cursor(100),
                *(_make_cursor(rng.randrange(120)) for _ in range(6)),
            ]
        )
    if isinstance(column.dataType, IntegerType):
        return rng.choice([None, 1, 1, 2, 3])
    if rng.random() < 0.15:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    return datetime(2024, 1, 1) + timedelta(
        days=14 * rng.randrange(-20, 24), hours=rng.choice([0, 23])
    )
