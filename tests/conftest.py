import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from shopflow.session import build_session  # noqa: E402

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_root(name: str) -> str:
    path = os.path.join(DATA_DIR, name)
    if not os.path.isdir(path):
        pytest.skip(f"no table set {name}")
    return path


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    return s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def root(request):
    return data_root(request.param)
