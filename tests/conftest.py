"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from logweir.plans.full_run import run_full_load
from logweir.session import build_session
from logweir.settings import Settings, scratch_settings
from logweir.sources.lake import Lake
from tests.made_up import LOG_FILES, write_edge_case_snapshot, write_log, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with daylight saving. Results must not depend on the session time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_path_factory.mktemp('derby')}",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop_snapshot(data_folder: Path) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_snapshot(data_folder: Path) -> str:
    return str(data_folder / "sf0.1")


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_snapshot(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_snapshot(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["shop_snapshot", "awkward_snapshot", "empty_snapshot"])
def any_snapshot(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def settings(spark: SparkSession) -> Settings:
    return scratch_settings(spark)


@pytest.fixture
def lake(spark: SparkSession, settings: Settings) -> Lake:
    return settings.open_lake(spark)


@pytest.fixture(scope="session")
def loaded_lake(spark: SparkSession) -> Lake:
    """Return a lake after an uninterrupted full load of `LOG_FILES`. Tests must not modify its five main tables."""
    settings = scratch_settings(spark)
    for name, lines in LOG_FILES.items():
        write_log(settings.log_folder, name, lines)
    run_full_load(spark, settings)
    return settings.open_lake(spark)
