import os
import tempfile

import pytest

from tavola.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    """A folder of raw tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", app_name="tavola-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tavola-tests-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for one test's files."""
    return tempfile.mkdtemp(prefix="tavola-test-")
