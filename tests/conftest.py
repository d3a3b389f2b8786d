import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from linewright.session import build_session
from tests import awkward_tables
from tests.limits import lowered_limits, session_settings


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Small tables with skewed keys and an edge case in nearly every row."""
    return awkward_tables.write_all(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return awkward_tables.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the current test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(session_settings(spark, settings))


@pytest.fixture
def as_if_huge(spark):
    with lowered_limits(spark):
        yield
