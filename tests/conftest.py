import os
from pathlib import Path

import pytest

from haulbook.session import build_session
from tests.support.odd_tables import write_edge_case_tables
from tests.support.sessions import TINY_LIMITS, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("haulbook-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture
def tiny_limits(spark):
    """Lower the thresholds so that small datasets exercise the hot-key and large-input code paths."""
    with configured(spark, TINY_LIMITS):
        yield


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Run against the sample tables with default limits, then the edge-case tables on the large-input code paths."""
    if request.param == "odd":
        request.getfixturevalue("tiny_limits")
    return request.getfixturevalue(f"{request.param}_dir")
