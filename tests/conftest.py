import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_dir(scale: str) -> str:
    """Folder of one scale of the input tables, under TEST_DATA_DIR."""
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    from pagewright.session import build_session

    session = build_session("local[*]", shuffle_partitions=8, app="pagewright-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir():
    return data_dir("sf0.001")
