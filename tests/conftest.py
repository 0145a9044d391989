import os
import tempfile

import pytest

from demandcast.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="demandcast-test-")
    session = local_session(cores=8, shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": f"{scratch}/checkpoints"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    path = os.path.join(data_root, "..", "odd") if not os.path.isdir(os.path.join(data_root, "odd")) \
        else os.path.join(data_root, "odd")
    return os.path.normpath(path)
