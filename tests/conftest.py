"""Shared test fixtures. `TEST_DATA_DIR` points to the directory containing the sample tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dwellmark import limits
from dwellmark.session import build_session
from tests import builders
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture
def large_table_plans(spark) -> Iterator[None]:
    """Lower every size limit so that small tables use the query plans meant for large ones."""
    lowered_limits = {
        limits.BROADCAST_ROWS: 2,
        limits.QUANTILE_VALUES: 3,
        limits.NEAREST_POINTS: 1,
        limits.MODEL_SPLITS: 800,
    }
    with settings(
        spark, {limit.setting: value for limit, value in lowered_limits.items()}
    ):
        yield


@pytest.fixture(params=["direct", "large"])
def either_plan(request) -> None:
    """Run a test once with the small-table query plans and once with the large-table plans."""
    if request.param == "large":
        request.getfixturevalue("large_table_plans")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return builders.append_parquet_files(
        tmp_path_factory.mktemp("odd"), **builders.make_edge_case_tables()
    )
