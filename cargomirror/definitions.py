"""Reference SQL definitions of each job's output, in DuckDB's dialect.

Each package stores them in its ``sql`` directory, named for what they compute. They favour clarity
over performance, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

from importlib.resources import files


def load_sql_definition(package: str, name: str) -> str:
    """Load the SQL definition ``name`` from a package such as ``"cargomirror.reports"``."""
    return (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
