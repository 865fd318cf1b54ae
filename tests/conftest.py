import os
from pathlib import Path

import pytest

from tests.awkward_data import write_edge_case_tables
from tests.support import write_tables
from tillecho.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Allow one retry per task, to mimic a cluster.
        "local[*,2]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "1000",
            "spark.sql.shuffle.partitions": "8",
            # A zone with a half-hour UTC offset exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
