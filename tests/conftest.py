import os
from pathlib import Path

import pytest

from ledgerlake import build_session
from tests.awkward import generate_edge_case_tables
from tests.support import NO_BROADCAST, settings, write_ledger


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to catch any step that converts a naive timestamp through the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "6g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def large_sample(data_dir):
    return data_dir / "sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_ledger(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_ledger(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(request):
    """Return the ledger fixture named by the test's indirect parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcast(spark):
    """Treat every table as too large to broadcast, simulating a large ledger."""
    with settings(spark, NO_BROADCAST):
        yield
