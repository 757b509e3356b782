import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from payloom.operators.skew import (
    BROADCAST_BYTES_SETTING,
    HOT_KEY_ROWS_SETTING,
    TASK_ROWS_SETTING,
)
from payloom.session import settings
from payloom.sources.warehouse import Warehouse
from tests.frames import Frames
from tests.sample_data import MessyPayroll, extreme_payroll, write_tables
from tests.sessions import LARGE_DATA_SETTINGS, LENIENT_SETTINGS, local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    with local_session(tmp_path_factory.mktemp("spark")) as session:
        yield session


@pytest.fixture(scope="session")
def frames(spark) -> Frames:
    return Frames(spark)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **MessyPayroll(seed=1).tables()
    )


@pytest.fixture(scope="session")
def extreme_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("extreme"), **extreme_payroll(seed=2))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def cluster_plans(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def task_rows(spark, cluster_plans) -> Iterator[int]:
    """Set and yield a low row threshold for task size and hot keys. Only the calendar can be broadcast."""
    limits = {
        TASK_ROWS_SETTING: "100",
        HOT_KEY_ROWS_SETTING: "100",
        BROADCAST_BYTES_SETTING: "2400",
    }
    with settings(spark, limits):
        yield 100


@pytest.fixture
def lenient_session(spark) -> Iterator[None]:
    with settings(spark, LENIENT_SETTINGS):
        yield
