from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from balancete.session import build_session
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("balancete-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_source() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def source() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_source(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(
        tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(seed=2).contents()
    )


@pytest.fixture(params=["source", "odd_source"])
def any_source(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
