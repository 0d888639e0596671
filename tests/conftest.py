import os
import tempfile

import pytest

from lakeworks.session import local_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="lakeworks-test-")
    s = local_session(cores="*", app="lakeworks-tests", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": os.path.join(work, "checkpoints"),
                             "spark.sql.warehouse.dir": os.path.join(work, "warehouse")})
    yield s
    s.stop()


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def data_root():
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")
