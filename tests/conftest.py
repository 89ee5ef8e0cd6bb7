from __future__ import annotations

import os
from pathlib import Path

import pytest

from cargomirror import build_session
from cargomirror.sinks import ParquetReplica
from cargomirror.sources import ParquetSource
from tests.samples import make_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with different non-UTC session and JVM time zones; results must not depend on either."""
    base_dir = tmp_path_factory.getbasetemp()
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.extraJavaOptions": f"-Duser.timezone=Asia/Tokyo -Dderby.stream.error.file={base_dir}/derby.log",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def awkward(spark, awkward_dir) -> ParquetSource:
    return ParquetSource(spark, awkward_dir)


@pytest.fixture
def source_of(spark, tmp_path_factory):
    """Return a factory that builds a source containing only the given rows."""
    return lambda **tables: ParquetSource(
        spark, write_tables(tmp_path_factory.mktemp("source"), **tables)
    )


@pytest.fixture
def replica(spark, tmp_path) -> ParquetReplica:
    return ParquetReplica(spark, str(tmp_path / "replica"))


@pytest.fixture
def set_conf(spark):
    """Override Spark configuration for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
