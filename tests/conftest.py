import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from tidewater.session import build_session

    session = build_session("local[4]", shuffle_partitions=4, app="tidewater-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """Folder of the smallest test scale (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
