import os
import tempfile

import pytest

from cuenca.session import build_session


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    extra = {}
    probe = build_session(master="local[4]", shuffle_partitions=4)
    if not probe.conf.get("spark.checkpoint.dir", None):
        probe.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cuenca-ckpt-"))
    probe.sparkContext.setLogLevel("ERROR")
    yield probe
    probe.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="cuenca-test-")
