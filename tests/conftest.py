from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stationlake.session import STARTUP_SETTINGS, configure
from stationlake.sources.lake import Lake
from tests.odd_export import write_edge_case_export

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        # Tests read stage metrics, and Spark retains only 1,000 stages by default.
        .config("spark.ui.retainedStages", "100000")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_export(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The smallest export, with edge-case rows added to each table."""
    return write_edge_case_export(
        data_root / "sf0.001", tmp_path_factory.mktemp("export")
    )


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Iterator[Lake]:
    temp_lake = Lake(spark, str(tmp_path / "lake")).create()
    yield temp_lake
    for namespace in spark.catalog.listDatabases(f"{temp_lake.name}_*"):
        spark.sql(f"DROP DATABASE {namespace.name} CASCADE")


@pytest.fixture
def no_central_listing(monkeypatch: pytest.MonkeyPatch) -> None:
    """Fail on any use of Spark's text and binary file readers, which hold the full file listing on the driver."""

    def fail_on_read(*_, **__):
        raise AssertionError("raw files were listed in one process")

    for reader in (DataFrameReader, DataStreamReader):
        for method in ("text", "load"):
            monkeypatch.setattr(reader, method, fail_on_read)
