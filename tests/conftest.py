import os
from pathlib import Path

import pytest

from tests import shop
from tillroll.runtime.session import get_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return shop.write_tables(
        tmp_path_factory.mktemp("awkward"), **shop.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def hollow_dir(tmp_path_factory) -> str:
    return shop.write_tables(
        tmp_path_factory.mktemp("hollow"), **shop.make_all_null_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return shop.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request) -> str:
    """Return the data directory selected by an indirect parameter, such as "awkward"."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def tables(tmp_path_factory):
    """Provide a factory that writes shop tables (empty if omitted) and returns their directory."""
    return lambda **rows_by_table: shop.write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
