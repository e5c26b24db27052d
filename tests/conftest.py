import os

import pytest

from relaylens.session import build_session


def tables_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 comes from the environment only.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="relaylens-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(tables_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(tables_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(tables_root(), "odd")
