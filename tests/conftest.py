import os
from pathlib import Path

import pytest

from tests import example
from tests.awkward_tables import write_edge_case_tables
from tests.support import write_lines
from watchtally.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "watchtally-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Realistic sample tables, large enough to train models on."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case tables with many ties, duplicates, nulls and boundary values."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture(scope="session")
def extreme_dir(tmp_path_factory):
    """A second set of edge-case tables that also includes minimum and maximum numbers and dates."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("extreme"), seed=11, with_extremes=True
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), seed=7, size=0)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def example_logs(tmp_path):
    return write_lines(tmp_path / "input" / "logs.txt", example.LOG_LINES)


@pytest.fixture
def example_catalog(tmp_path):
    return write_lines(tmp_path / "input" / "catalog.csv", example.CATALOG_LINES)


@pytest.fixture
def folder(tmp_path):
    """An output path that does not exist yet."""
    return str(tmp_path / "output")
