"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from panelkit import build_session
from tests.made_up_tables import make_edge_case_tables, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="awkward,empty,sf0.001",
        help="the data sets that whole jobs are checked on: awkward, empty, or folders in TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_folder" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data-sets").split(",")
        metafunc.parametrize(
            "data_folder", dataset_names, indirect=True, scope="session"
        )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "panelkit tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the root directory of the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def data_folder(request, tmp_path_factory) -> str:
    """Return a dataset directory, parametrized by ``--data-sets``."""
    if request.param == "awkward":
        return request.getfixturevalue("awkward_folder")
    if request.param == "empty":
        return write_tables(tmp_path_factory.mktemp("empty"))
    return str(request.getfixturevalue("sample_data") / request.param)
